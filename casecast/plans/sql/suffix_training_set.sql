SELECT trace_id, n::INT AS n, max_length::INT AS max_length, k::INT AS k, split,
    list_resize(codes[:k], max_length, 0) AS truncated_tokenized,
    list_resize(codes[k + 1:], max_length, 0) AS remaining_tokenized, features
FROM drawn_cases JOIN coded_cases USING (trace_id)
