WITH checks AS (
    SELECT unnest(range(8)) AS number, unnest([
        'no_trace_id', 'no_activity', 'no_time',
        'negative_step', 'overlap', 'out_of_order', 'repeated_event', 'duration_mismatch'
    ]) AS check_name
),
outcomes AS (
    SELECT trace_id, event_order, unnest(range(3)) AS number,
        unnest([trace_id IS NULL, activity IS NULL, start_ts IS NULL OR end_ts IS NULL]) AS failed
    FROM event_log
    UNION ALL
    SELECT e.trace_id, e.event_order, unnest(range(3, 8)),
        unnest([
            e.end_ts < e.start_ts, e.start_ts < p.end_ts, e.start_ts < p.start_ts,
            e.event_order > first_order, abs(e.duration - e.step) > 1
        ])
    FROM finished e
    LEFT JOIN finished p ON p.trace_id = e.trace_id AND p.position = e.position - 1
    LEFT JOIN (SELECT event_id, min(event_order) AS first_order FROM finished GROUP BY ALL) ids
        ON ids.event_id = e.event_id
)
SELECT check_name, count(*) FILTER (failed) AS n_rows,
    count(DISTINCT trace_id) FILTER (failed) AS n_cases,
    min(event_order) FILTER (failed) AS first_event_order
FROM checks LEFT JOIN outcomes USING (number)
GROUP BY check_name
