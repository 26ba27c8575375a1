WITH signups AS (
    SELECT date_trunc('month', signup) AS signed, churn
    FROM {{export_readings}}
    WHERE signup IS NOT NULL AND churn IS NOT NULL
),
aged AS (
    SELECT signed, churn, unnest(range(1, date_diff('month', signed, (SELECT max(signed) FROM signups)) + 1)) AS age
    FROM signups
)
SELECT strftime(signed + to_months(age::integer), '%Y-%m') AS observation_month,
       CASE WHEN age <= 3 THEN 'RECENT' WHEN age <= 12 THEN 'ETABLI' ELSE 'ANCIEN' END AS level,
       count(*) AS row_count, avg(churn) AS churn_rate
FROM aged
GROUP BY ALL
HAVING count(*) >= 10
