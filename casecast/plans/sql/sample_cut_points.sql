SELECT trace_id, n::INT AS n, k::INT AS k, activities[:k] AS prefix, activities[k + 1:] AS suffix
FROM drawn_cases
