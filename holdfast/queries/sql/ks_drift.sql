WITH sides AS (
    SELECT column_name, x, 1 AS trained FROM {{extract_numbers}} WHERE newest = 1
    UNION ALL
    SELECT column_name, x::double, 0 FROM {{account_numbers}}
),
distances AS (
    SELECT column_name, n::bigint AS n_reference, m::bigint AS n_current, max(abs(below_n / n - below_m / m)) AS ks
    FROM (SELECT column_name, sum(trained) OVER whole AS n, sum(1 - trained) OVER whole AS m,
                 sum(trained) OVER (whole ORDER BY x) AS below_n, sum(1 - trained) OVER (whole ORDER BY x) AS below_m
          FROM sides
          WINDOW whole AS (PARTITION BY column_name))
    WHERE n > 0 AND m > 0
    GROUP BY ALL
)
SELECT * EXCLUDE tail, CASE WHEN ks = 0 THEN 1 WHEN tail < 1e-12 THEN 0 ELSE tail END AS p_value,
       p_value < 0.05 AS significant
FROM (SELECT *, 2 * list_sum([pow(-1, k - 1) * exp(-2 * k * k * ks * ks * n_reference * n_current
                                                    / (n_reference + n_current)) FOR k IN range(1, 5000)]) AS tail
      FROM distances)
