WITH spans AS (
    SELECT c.trace_id, c.account_ref, c.total_duration,
        min(least(start_ts, end_ts)) AS opened_at, max(greatest(start_ts, end_ts)) AS closed_at
    FROM cases c JOIN finished USING (trace_id)
    WHERE c.account_ref IS NOT NULL
    GROUP BY ALL
)
SELECT c.trace_id, c.account_ref, c.opened_at,
    count(*) FILTER (o.opened_at <= c.opened_at AND o.closed_at > c.opened_at) AS open_cases,
    count(*) FILTER (o.closed_at <= c.opened_at) AS closed_cases,
    avg(o.total_duration) FILTER (o.closed_at <= c.opened_at) AS mean_closed_total
FROM spans c LEFT JOIN spans o ON o.account_ref = c.account_ref AND o.trace_id <> c.trace_id
GROUP BY ALL
