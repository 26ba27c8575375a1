WITH cells AS (
    SELECT column_name, strftime(signup, '%Y-%m')[:if(column_name = 'csat', 4, 7)] AS cohort, x
    FROM {{export_readings}} UNPIVOT (x FOR column_name IN (csat, tickets_support_90j, delai_reponse_support_h))
)
SELECT column_name, cohort, count(*) AS row_count, avg(x) AS mean, sum(x) AS total, overall_mean,
       count(*) OVER (PARTITION BY column_name) <= 8
           OR row_number() OVER (PARTITION BY column_name ORDER BY cohort) % 6 = 1 AS in_preview
FROM cells JOIN (SELECT column_name, avg(x) AS overall_mean FROM cells GROUP BY ALL) USING (column_name)
WHERE cohort IS NOT NULL
GROUP BY column_name, cohort, overall_mean
HAVING count(*) >= 10
