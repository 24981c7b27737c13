SELECT activity, count(*) AS n_events, count(DISTINCT trace_id) AS n_cases,
    sum(step)::BIGINT AS total_step, sum(wait)::BIGINT AS total_wait,
    median(step::DOUBLE) AS median_step, quantile_cont(wait::DOUBLE, 0.9) AS p90_wait,
    coalesce(sum(step + wait) FILTER (visit > 1), 0)::BIGINT AS rework_seconds
FROM (
    SELECT *, lag(gap, 1, 0) OVER (PARTITION BY trace_id ORDER BY position) AS wait,
        row_number() OVER (PARTITION BY trace_id, activity ORDER BY position) AS visit
    FROM finished
)
GROUP BY activity
