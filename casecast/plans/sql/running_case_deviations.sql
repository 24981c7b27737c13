WITH old AS (
    SELECT list(activity ORDER BY event_order) AS path FROM event_log
    WHERE COLUMNS('^(trace_id|activity|start_ts|end_ts)$') IS NOT NULL GROUP BY trace_id
), new AS (
    SELECT trace_id, list(activity ORDER BY event_order) AS path
    FROM (SELECT DISTINCT * FROM live_events)
    WHERE COLUMNS('^(trace_id|activity|start_ts|end_ts)$') IS NOT NULL GROUP BY trace_id
), onward AS (
    SELECT path[:m] AS prefix, path[m] AS here, path[m + 1] AS next, count(*) AS cases
    FROM (SELECT path, unnest(range(len(path) + 1)) AS m FROM old) GROUP BY ALL
), precedents AS (
    SELECT prefix, sum(cases)::BIGINT AS support,
        first(next ORDER BY next IS NULL, cases DESC, next) AS usual
    FROM onward GROUP BY prefix
), walked AS (
    SELECT trace_id, m, path[:m] AS prefix, path[m] AS here, path[m + 1] AS next
    FROM (SELECT *, unnest(range(len(path) + 1)) AS m FROM new)
)
SELECT trace_id, max(m)::INT AS n,
    coalesce(max(m) FILTER (support > 0), 0)::INT AS matched_length,
    coalesce(min(support), 0) AS support,
    first(next ORDER BY m DESC) FILTER (support > 0 OR m = 0) AS deviating_activity,
    first(usual ORDER BY m DESC) FILTER (support > 0) AS usual_activity,
    count(next) FILTER (m > 0 AND seen IS NULL)::INT AS unseen_transitions
FROM walked LEFT JOIN precedents USING (prefix)
    LEFT JOIN (SELECT DISTINCT here, next, true AS seen FROM onward) USING (here, next)
GROUP BY trace_id
