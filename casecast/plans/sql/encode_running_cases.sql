SELECT trace_id, n::INT AS n, (n - len(known))::INT AS unknown_activities,
    len(known) > 12 AS is_truncated, input_1, input_2
FROM running_inputs
