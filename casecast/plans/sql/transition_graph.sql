SELECT a.code || '->' || coalesce(b.code, -1) AS transition, activity, next_activity,
    count(*) AS n_events, count(DISTINCT trace_id) AS n_cases,
    count(*) / any_value(a.frequency) AS probability, sum(gap)::BIGINT AS total_wait,
    median(gap::DOUBLE) AS median_wait, count(*) FILTER (gap < 0) AS negative_waits
FROM finished
JOIN vocabulary a ON a.field = 'activity' AND a.label = activity
LEFT JOIN vocabulary b ON b.field = 'activity' AND b.label = next_activity
GROUP BY ALL
