SELECT trace_id, total_duration, sla, risk,
    CASE WHEN total_duration > sla AND total_duration <= 1.5 * sla THEN 1
         WHEN total_duration > 1.5 * sla AND total_duration <= 2 * sla THEN 2
         WHEN total_duration > 2 * sla THEN 3 ELSE 0 END AS risk_closed
FROM graded_cases
