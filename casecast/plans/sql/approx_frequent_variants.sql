SELECT activities, count(*) AS estimated_cases, (SELECT count(*) FROM cases) AS all_cases
FROM cases
GROUP BY activities
HAVING 100 * count(*) >= (SELECT count(*) FROM cases)
