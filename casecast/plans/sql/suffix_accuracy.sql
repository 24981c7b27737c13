SELECT model_version, count(*) AS n_scores, sum(steps)::BIGINT AS n_positions,
    sum(hits)::BIGINT AS n_hits, n_hits / nullif(n_positions, 0) AS masked_accuracy,
    avg(all_right::INT) AS sequence_accuracy
FROM (
    SELECT score_id, model_version, count(*) FILTER (true_code <> 0) AS steps,
        count(*) FILTER (true_code <> 0 AND true_code = predicted_code) AS hits,
        bool_and(true_code = predicted_code) AS all_right
    FROM suffix_positions
    GROUP BY ALL
)
GROUP BY model_version
