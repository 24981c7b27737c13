SELECT model_version, scored_at::DATE AS score_date, count(*) AS n_scores,
    avg(abs(error)) AS mae, max(abs(error)) AS max_error
FROM matched_times
GROUP BY ALL
