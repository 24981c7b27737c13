SELECT model_version, least(greatest(floor(confidence * 10), 0), 9)::INT + 1 AS confidence_band,
    count(*) AS n_positions, avg(confidence) AS mean_confidence,
    avg((true_code = predicted_code)::INT) AS hit_rate
FROM suffix_positions
GROUP BY ALL
