SELECT field, label, count(*) AS n_events, count(DISTINCT trace_id) AS n_cases,
    count(*) / (SELECT count(*) FROM running) AS event_share,
    min(received_at) AS first_received
FROM event_labels ANTI JOIN saved_vocabulary USING (field, label)
WHERE side = 'running'
GROUP BY field, label
