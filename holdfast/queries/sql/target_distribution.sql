SELECT churn, CASE churn WHEN 0 THEN 'actif' WHEN 1 THEN 'resilie' ELSE '?' END AS label, count(*) AS account_count,
       count(*) / (SELECT count(*) FROM accounts) AS share, (SELECT avg(churn) FROM accounts) AS churn_rate
FROM accounts
WHERE churn IS NOT NULL
GROUP BY churn
