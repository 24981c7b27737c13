SELECT field, label,
    coalesce(
        s.code,
        coalesce(max(s.code) OVER (PARTITION BY field), 0)
            + row_number() OVER (PARTITION BY field, s.code IS NULL ORDER BY v.code)
    )::INT AS code,
    coalesce(frequency, 0) AS frequency, s.code IS NULL AS is_new
FROM vocabulary v FULL JOIN saved_vocabulary s USING (field, label)
