WITH decoded AS (
    SELECT request_id, instance_no, list(attr_label ORDER BY place) AS attr_labels
    FROM (
        SELECT request_id, instance_no, unnest(range(6)) AS place, unnest(input_2) AS code,
            unnest(['account_ref', 'channel', 'product', 'urgency', 'district', 'is_vip'])
                AS attr_name
        FROM instances
    ) LEFT JOIN saved_attributes USING (attr_name, code)
    GROUP BY ALL
)
SELECT request_id, instance_no, input_1, input_2,
    [name_by_code[code] FOR code IN input_1 IF name_by_code[code] IS NOT NULL] AS activities,
    attr_labels
FROM instances JOIN decoded USING (request_id, instance_no), saved_names
