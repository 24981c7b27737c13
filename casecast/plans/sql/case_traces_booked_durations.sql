SELECT *, total_duration - clock_total AS difference
FROM (
    SELECT trace_id, list(activity ORDER BY position) AS activities,
        list(coalesce(duration, 0) ORDER BY position) AS activity_durations,
        list(gap ORDER BY position) AS transition_durations,
        count(*) FILTER (duration IS NULL)::INT AS missing_durations,
        sum(coalesce(duration, 0) + gap)::BIGINT AS total_duration,
        sum(step + gap)::BIGINT AS clock_total
    FROM finished
    GROUP BY trace_id
)
