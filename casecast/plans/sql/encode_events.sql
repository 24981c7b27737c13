SELECT event_order, trace_id, code AS activity_code,
    lead(code, 1, -1) OVER (PARTITION BY trace_id ORDER BY position) AS next_code,
    code || '->' || next_code AS transition,
    features[1] AS account_ref, features[2] AS channel, features[3] AS product,
    features[4] AS urgency, features[5] AS district, features[6] AS is_vip
FROM coded_events
