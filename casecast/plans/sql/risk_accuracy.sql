SELECT model_version, risk, risk_predicted, count(*) AS n_scores, accuracy_percentage
FROM (
    SELECT *, 100 * avg((risk = risk_predicted)::INT) OVER (PARTITION BY model_version)
        AS accuracy_percentage
    FROM matched_times
)
GROUP BY ALL
