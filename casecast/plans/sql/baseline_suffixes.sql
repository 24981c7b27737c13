WITH votes AS (
    SELECT e.activity AS last_activity, ahead, activities[position + ahead] AS outcome,
        count(*) AS n_cuts
    FROM finished e JOIN cases USING (trace_id),
        (SELECT unnest(range(1, max(n) + 1)) AS ahead FROM cases)
    WHERE position < e.n OR e.n = 1
    GROUP BY ALL
),
choices AS (
    SELECT last_activity, ahead, sum(n_cuts)::BIGINT AS support,
        first(outcome ORDER BY n_cuts DESC, code NULLS FIRST) AS choice
    FROM votes LEFT JOIN vocabulary ON field = 'activity' AND label = outcome
    GROUP BY ALL
)
SELECT trace_id, activity AS last_activity, coalesce(max(support), 0) AS support,
    coalesce(list(choice ORDER BY ahead) FILTER (choice IS NOT NULL), []) AS predicted_sequence
FROM running LEFT JOIN choices ON choices.last_activity = activity
WHERE position = n
GROUP BY trace_id, activity
