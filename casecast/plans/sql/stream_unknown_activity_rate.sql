SELECT date_trunc('hour', start_ts) - to_hours(hours_back) AS window_start, count(*) AS n_events,
    count(*) FILTER (code IS NULL) AS n_unknown, n_unknown / n_events AS unknown_share,
    coalesce(list_sort(list(DISTINCT activity) FILTER (code IS NULL)), []) AS unknown_activities
FROM running LEFT JOIN saved_activities USING (activity), range(6) t(hours_back)
GROUP BY 1
