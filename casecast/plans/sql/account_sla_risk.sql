SELECT trace_id, account_ref, total_duration, count(*) OVER account AS account_cases,
    median(total_duration::DOUBLE) OVER account AS sla,
    CASE WHEN total_duration > sla AND total_duration < 1.5 * sla THEN 1
         WHEN total_duration > 1.5 * sla AND total_duration < 2 * sla THEN 2
         WHEN total_duration > 2 * sla THEN 3 ELSE 0 END AS risk,
    rank() OVER (account ORDER BY total_duration DESC) AS slowness_rank
FROM cases
WINDOW account AS (PARTITION BY account_ref)
