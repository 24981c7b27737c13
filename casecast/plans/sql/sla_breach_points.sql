SELECT DISTINCT ON (trace_id) trace_id, position::INT AS position, activity, elapsed,
    (n - position)::INT AS events_left,
    CASE WHEN elapsed - step > sla THEN 'waiting' ELSE 'working' END AS phase, sla
FROM finished, agreement
WHERE elapsed > sla
ORDER BY trace_id, position
