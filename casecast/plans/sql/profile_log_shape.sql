SELECT coalesce(sum(n), 0)::BIGINT AS n_events, count(*) AS n_cases,
    (SELECT count(*) FROM event_log) - n_events AS skipped_rows,
    (SELECT count(DISTINCT activity) + 1 FROM finished)::INT AS n_classes,
    max(n)::INT AS max_length,
    first(trace_id ORDER BY n DESC, trace_id) AS longest_trace_id,
    count(*) FILTER (n = 1) AS single_event_cases,
    1 - n_events / (n_cases * max_length) AS padding_share,
    ['account_ref', 'channel', 'product', 'urgency', 'district', 'is_vip'] AS attributes
FROM cases
