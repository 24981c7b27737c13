WITH ended AS (
    SELECT max(end_ts)::DATE AS end_date, any_value(total_duration) AS total
    FROM finished GROUP BY trace_id
),
days AS (
    SELECT d.end_date, count(h.total) AS history_cases, median(h.total::DOUBLE) AS sla
    FROM (SELECT DISTINCT end_date FROM ended) d
    LEFT JOIN ended h ON h.end_date BETWEEN d.end_date - 30 AND d.end_date - 1
    GROUP BY d.end_date
)
SELECT end_date, count(*) AS n_cases, history_cases, sla,
    sum((total > sla)::INT)::BIGINT AS n_misses
FROM ended JOIN days USING (end_date)
GROUP BY ALL
