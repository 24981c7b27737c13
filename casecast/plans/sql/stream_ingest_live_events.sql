SELECT DISTINCT event_order, trace_id, activity, start_ts, end_ts,
    received_at::DATE AS received_date,
    CASE WHEN trace_id IS NULL THEN 'no_trace_id' WHEN activity IS NULL THEN 'no_activity'
         WHEN start_ts IS NULL OR end_ts IS NULL THEN 'no_time' ELSE 'stored' END AS status
FROM live_events
