SELECT trace_id, prefix_len, true_codes AS target_codes,
    [[(class = code)::INT::FLOAT FOR class IN range(30)] FOR code IN true_codes] AS target
FROM suffix_points
