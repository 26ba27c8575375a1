WITH fenced AS (
    SELECT column_name, x::double AS value, q1::double AS q1, q3::double AS q3,
           x < q1 - 1.5 * (q3 - q1) AS low, x > q3 + 1.5 * (q3 - q1) AS high
    FROM {{account_numbers}}
    JOIN (SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3
          FROM {{account_numbers}} GROUP BY ALL) USING (column_name)
)
SELECT column_name, count(*) AS n, q1, q3,
       count(*) FILTER (low) AS low_count, min(value) FILTER (low) AS low_min, max(value) FILTER (low) AS low_max,
       count(*) FILTER (high) AS high_count, min(value) FILTER (high) AS high_min, max(value) FILTER (high) AS high_max,
       (low_count + high_count) / n AS share
FROM fenced
GROUP BY column_name, q1, q3
