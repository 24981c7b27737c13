SELECT model_version, count(*) AS n_cases, count(*) FILTER (missed) AS n_misses,
    count(lead_time) FILTER (missed) AS n_caught,
    count(lead_time) FILTER (NOT missed) AS n_false_alarms,
    median(lead_time) FILTER (missed) AS median_lead
FROM (
    SELECT model_version, trace_id, total_duration > sla AS missed,
        max(sla - elapsed) FILTER (elapsed <= sla AND predicted_total > sla) AS lead_time
    FROM matched_times
    GROUP BY ALL
)
GROUP BY model_version
