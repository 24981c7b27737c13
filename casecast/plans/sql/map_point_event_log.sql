SELECT *, median(total_duration::DOUBLE) OVER () AS sla,
    CASE WHEN total_duration > sla AND total_duration < 1.5 * sla THEN 1
         WHEN total_duration > 1.5 * sla AND total_duration < 2 * sla THEN 2
         WHEN total_duration > 2 * sla THEN 3 ELSE 0 END AS risk
FROM (
    SELECT user_id, ts::DATE AS case_date,
        list(event_type ORDER BY event_id, ts, event_type) AS activities,
        coalesce(sum(gap), 0)::BIGINT AS total_duration
    FROM (
        SELECT *, (epoch_us(lead(ts) OVER in_case) - epoch_us(ts)) // 1000000 AS gap
        FROM events
        WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL
        WINDOW in_case AS (PARTITION BY user_id, ts::DATE ORDER BY event_id, ts, event_type)
    )
    GROUP BY ALL
)
