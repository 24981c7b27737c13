WITH latest AS (
    SELECT DISTINCT ON (trace_id, prefix_len, model_version)
        trace_id, prefix_len, model_version, abs(error) AS miss
    FROM matched_times
    ORDER BY trace_id, prefix_len, model_version, scored_at DESC, score_id DESC
)
SELECT a.model_version AS version_a, b.model_version AS version_b, count(*) AS n_points,
    avg(a.miss) AS mae_a, avg(b.miss) AS mae_b,
    count(*) FILTER (a.miss < b.miss) AS wins_a, count(*) FILTER (b.miss < a.miss) AS wins_b
FROM latest a JOIN latest b USING (trace_id, prefix_len)
WHERE a.model_version < b.model_version
GROUP BY ALL
