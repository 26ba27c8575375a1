-- The box plot of each (column_name, part) of the enclosing statement's `cells`, whose x are exact decimals.
SELECT column_name, part, count(*) AS n, q[1]::double AS q1, q[2]::double AS median, q[3]::double AS q3,
       least(min(x) FILTER (inside), q[1])::double AS whisker_low,
       greatest(max(x) FILTER (inside), q[3])::double AS whisker_high,
       count(*) FILTER (NOT inside) AS outliers
FROM (SELECT *, x BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
      FROM cells
      JOIN (SELECT column_name, part, quantile_cont(x, [0.25, 0.5, 0.75]) AS q FROM cells GROUP BY ALL)
      USING (column_name, part))
GROUP BY column_name, part, q
