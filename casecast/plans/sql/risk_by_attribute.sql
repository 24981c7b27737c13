SELECT field AS attr_name, label, count(*) AS n_cases,
    median(total_duration::DOUBLE) AS median_total,
    [
        count(*) FILTER (risk = 0), count(*) FILTER (risk = 1),
        count(*) FILTER (risk = 2), count(*) FILTER (risk = 3)
    ] AS tier_counts,
    avg((total_duration > sla)::INT) AS miss_share
FROM event_labels JOIN graded_cases USING (trace_id)
WHERE side = 'finished' AND position = 1 AND field <> 'activity'
GROUP BY field, label
