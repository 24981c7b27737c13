SELECT trace_id, n::INT AS n, k::INT AS k, split,
    list_resize(codes[:k], max_length, 0) AS truncated_tokenized, features, total_duration,
    list_sum(steps[:k] || gaps[:k - 1])::BIGINT AS elapsed, total_duration - elapsed AS remaining
FROM drawn_cases JOIN coded_cases USING (trace_id)
