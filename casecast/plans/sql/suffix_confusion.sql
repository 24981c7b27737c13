SELECT model_version, true_code, predicted_code,
    any_value(name_by_code[true_code]) AS true_activity,
    any_value(name_by_code[predicted_code]) AS predicted_activity,
    count(*) AS n_positions,
    count(*) / sum(count(*)) OVER (PARTITION BY model_version, true_code) AS share
FROM suffix_positions, saved_names
GROUP BY model_version, true_code, predicted_code
