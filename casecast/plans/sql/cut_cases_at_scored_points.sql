SELECT p.trace_id, prefix_len, activities[:prefix_len] AS prefix,
    activities[prefix_len + 1:] AS suffix, elapsed, c.total_duration - elapsed AS remaining,
    c.total_duration
FROM (
    SELECT trace_id, prefix_len FROM time_scores
    UNION
    SELECT trace_id, prefix_len FROM suffix_scores
) p
JOIN finished e ON e.trace_id = p.trace_id AND e.position = p.prefix_len
JOIN cases c ON c.trace_id = p.trace_id
