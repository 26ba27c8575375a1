WITH points AS (
    SELECT try_cast(round_even(fonctionnalites_utilisees / fonctionnalites_total * 100, 0) AS bigint) AS x,
           count(*) AS row_count, avg(churn) AS churn_rate, 100 * avg(churn) AS y, pow(count(*), 2) AS w
    FROM {{export_readings}}
    WHERE fonctionnalites_total <> 0 AND churn IS NOT NULL AND x IS NOT NULL
    GROUP BY x
),
centred AS (
    SELECT *, sum(w * x) OVER () / sum(w) OVER () AS mean_x, sum(w * y) OVER () / sum(w) OVER () AS mean_y FROM points
)
SELECT x AS usage_pct, row_count, churn_rate,
       sum(w * (x - mean_x) * (y - mean_y)) OVER () / nullif(sum(w * pow(x - mean_x, 2)) OVER (), 0) AS slope,
       mean_y - slope * mean_x AS intercept
FROM centred
