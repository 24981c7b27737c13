SELECT row_number() OVER by_rank AS variant_rank, activities, n_cases, first_trace_id,
    sum(n_cases) OVER by_rank / sum(n_cases) OVER () AS cumulative_share, median_total, n_misses
FROM (
    SELECT activities, count(*) AS n_cases, min(trace_id) AS first_trace_id,
        median(total_duration::DOUBLE) AS median_total,
        count(*) FILTER (total_duration > sla) AS n_misses
    FROM graded_cases
    GROUP BY activities
)
WINDOW by_rank AS (ORDER BY n_cases DESC, first_trace_id)
