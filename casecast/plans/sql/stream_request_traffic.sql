SELECT date_trunc('hour', received_at) AS window_start, coalesce(caller, 'unknown') AS caller,
    count(*) AS n_requests, count(*) FILTER (NOT is_valid) AS n_invalid,
    coalesce(sum(size), 0)::BIGINT AS n_instances, coalesce(max(size), 0)::INT AS max_instances,
    coalesce(sum(with_unknown), 0)::BIGINT AS n_unknown
FROM requests LEFT JOIN (
    SELECT request_id, count(*) AS size, count(*) FILTER (-1 IN input_2) AS with_unknown
    FROM instances GROUP BY request_id
) USING (request_id)
GROUP BY 1, 2
