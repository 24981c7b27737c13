WITH cuts AS (
    SELECT position, activity, (total_duration - elapsed)::DOUBLE AS remainder
    FROM finished WHERE position < n OR n = 1
),
forecasts AS (
    SELECT trace_id, position::INT AS k, elapsed,
        coalesce(typical, (SELECT median(remainder) FROM cuts)) AS predicted_remaining,
        coalesce(support, 0) AS support, (SELECT sla FROM agreement) AS sla
    FROM running LEFT JOIN (
        SELECT position, activity, median(remainder) AS typical, count(*) AS support
        FROM cuts GROUP BY ALL
    ) USING (position, activity)
    WHERE position = n
)
SELECT * EXCLUDE (total),
    CASE WHEN total > sla AND total < 1.5 * sla THEN 1
         WHEN total > 1.5 * sla AND total < 2 * sla THEN 2
         WHEN total > 2 * sla THEN 3 ELSE 0 END AS risk_predicted
FROM (SELECT *, elapsed + predicted_remaining AS total FROM forecasts)
