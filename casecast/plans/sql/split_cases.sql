SELECT trace_id, n::INT AS n, split,
    row_number() OVER (PARTITION BY split ORDER BY trace_id) AS row_no
FROM drawn_cases
