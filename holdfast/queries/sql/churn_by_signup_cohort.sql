SELECT grain, cohort, count(*) AS row_count, sum(churn) AS churned, avg(churn) AS churn_rate
FROM (SELECT churn, strftime(signup, '%Y') AS year, strftime(signup, '%Y-%m') AS month FROM {{export_readings}})
UNPIVOT (cohort FOR grain IN (year, month))
WHERE churn IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 10
