SELECT model_version, reported AS prefix_len, count(*) AS n_scores,
    avg(abs(error)) AS mae, avg(error) AS bias
FROM (SELECT *, unnest([0, prefix_len]) AS reported FROM matched_times)
GROUP BY model_version, reported
