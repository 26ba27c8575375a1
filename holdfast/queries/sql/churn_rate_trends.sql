WITH points AS (
    SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY place) - 1 AS x, 100 * churn_rate AS y,
           pow(row_count, 2) AS w
    FROM (SELECT column_name, place, churn_rate, row_count FROM {{churn_bands}}
          UNION ALL
          SELECT 'date_souscription', replace(cohort, '-', '')::double, churn_rate, row_count
          FROM {{churn_by_signup_cohort}}
          WHERE grain = 'month')
)
SELECT column_name, count(*)::integer AS points,
       (sum(w) * sum(w * x * y) - sum(w * x) * sum(w * y)) / nullif(sum(w) * sum(w * x * x) - pow(sum(w * x), 2), 0)
           AS slope,
       (sum(w * y) - slope * sum(w * x)) / sum(w) AS intercept
FROM points
GROUP BY column_name
