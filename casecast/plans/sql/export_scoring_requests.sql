SELECT trace_id, prefix_len,
    '{"instances":[{"input_1":[' || array_to_string(list_resize(known[-12:], 12, 0), ',')
        || '],"input_2":[' || array_to_string(input_2, ',') || ']}],"parameters":{}}' AS payload
FROM (
    SELECT *, [code FOR code IN path[:prefix_len] IF code IS NOT NULL] AS known
    FROM (SELECT DISTINCT trace_id, prefix_len FROM time_scores) JOIN saved_cases USING (trace_id)
    WHERE side = 'finished' AND prefix_len BETWEEN 1 AND len(path)
)
