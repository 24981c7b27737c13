SELECT trace_id, list(activity ORDER BY position) AS activities,
    sum(step + coalesce(gap, 0))::BIGINT AS total_duration,
    count(DISTINCT file_name)::INT AS n_files,
    first(account_ref ORDER BY position) AS account_ref
FROM (
    SELECT *, (epoch_us(end_ts) - epoch_us(start_ts)) // 1000000 AS step,
        (epoch_us(lead(start_ts) OVER in_case) - epoch_us(end_ts)) // 1000000 AS gap
    FROM csv_events
    WINDOW in_case AS (PARTITION BY trace_id ORDER BY position)
)
GROUP BY trace_id
