SELECT model_version, reported AS position, count(DISTINCT score_id) AS n_scores,
    avg(-ln(least(greatest(chance, 1e-7), 1 - 1e-7))) AS loss
FROM (SELECT *, unnest([0, position]) AS reported FROM suffix_positions)
GROUP BY model_version, reported
