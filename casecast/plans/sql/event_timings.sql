SELECT event_order, trace_id, position::INT AS position, activity, next_activity, next_start,
    step AS activity_duration, gap AS transition_duration, total_duration
FROM finished
