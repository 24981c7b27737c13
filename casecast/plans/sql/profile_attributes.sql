WITH seen AS (SELECT * FROM event_labels WHERE side = 'finished' AND field <> 'activity'),
by_label AS (
    SELECT field, count(*) AS n_labels, max(n) AS top_rows,
        first(label ORDER BY n DESC, first_order) AS top_label,
        count(*) FILTER (n_cases = 1) AS single_case_labels
    FROM (
        SELECT field, label, count(*) AS n, min(event_order) AS first_order,
            count(DISTINCT trace_id) AS n_cases
        FROM seen GROUP BY ALL
    )
    GROUP BY field
),
by_case AS (
    SELECT field, count(*) FILTER (n_labels > 1) AS changing_cases
    FROM (SELECT field, trace_id, count(DISTINCT label) AS n_labels FROM seen GROUP BY ALL)
    GROUP BY field
),
missing AS (
    UNPIVOT (
        SELECT count(*) - count(COLUMNS('account_ref|channel|product|urgency|district|is_vip'))
        FROM finished
    ) ON COLUMNS(*) INTO NAME field VALUE null_rows
)
SELECT field AS attr_name, n_labels, null_rows, top_label, top_rows, single_case_labels,
    changing_cases
FROM by_label JOIN by_case USING (field) JOIN missing USING (field)
