SELECT a.column_name AS column_a, b.column_name AS column_b, count(*) AS n, nullif(corr(a.x, b.x), 'nan') AS r,
       coalesce((r > 0.5 OR r < -0.2) AND round(r, 9) <> 1, false) AS notable
FROM {{account_numbers}} AS a JOIN {{account_numbers}} AS b USING (client_id)
GROUP BY column_a, column_b
