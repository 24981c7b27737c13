WITH rebuilt AS (
    SELECT trace_id, list(activity ORDER BY event_order) AS activities,
        sum(step + coalesce(gap, 0))::BIGINT AS total_duration
    FROM (
        SELECT *, (epoch_us(end_ts) - epoch_us(start_ts)) // 1000000 AS step,
            (epoch_us(lead(start_ts) OVER in_case) - epoch_us(end_ts)) // 1000000 AS gap
        FROM updated_log
        WHERE trace_id IS NOT NULL AND activity IS NOT NULL
          AND start_ts IS NOT NULL AND end_ts IS NOT NULL
        WINDOW in_case AS (PARTITION BY trace_id ORDER BY event_order)
    )
    GROUP BY trace_id
)
SELECT trace_id,
    CASE WHEN b.activities IS NULL THEN 'new' WHEN a.activities IS NULL THEN 'removed'
         ELSE 'changed' END AS change_kind,
    b.activities AS activities_before, b.total_duration AS total_before,
    a.activities AS activities_after, a.total_duration AS total_after
FROM cases b FULL JOIN rebuilt a USING (trace_id)
WHERE a.activities IS DISTINCT FROM b.activities OR a.total_duration <> b.total_duration
