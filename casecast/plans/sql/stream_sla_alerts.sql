SELECT trace_id, alert_level, factor * sla AS threshold
FROM (
    SELECT trace_id, (epoch_us(max(end_ts)) - epoch_us(min(start_ts))) // 1000000 AS age
    FROM running GROUP BY trace_id
), agreement, (VALUES (1, 1.0), (2, 1.5), (3, 2.0)) levels(alert_level, factor)
WHERE age > factor * sla
