WITH shares AS (
    SELECT field, label,
        count(*) FILTER (side = 'finished') AS past, count(*) FILTER (side = 'running') AS present,
        abs(past / (SELECT count(*) FROM cases) - present / (SELECT count(*) FROM running_inputs))
            AS shift
    FROM event_labels
    WHERE position = 1 AND field <> 'activity'
    GROUP BY field, label
)
SELECT field AS attr_name, sum(shift) / 2 AS distance, max(shift) AS max_shift,
    count(*) FILTER (past = 0) AS new_labels,
    coalesce(sum(present) FILTER (past = 0), 0)::BIGINT AS new_label_cases
FROM shares
GROUP BY field
