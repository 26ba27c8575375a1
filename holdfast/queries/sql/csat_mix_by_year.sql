WITH scores AS (
    SELECT year(signup)::integer AS signup_year,
           try_cast(trunc(try_cast(plain.csat AS decimal(38, 18))) AS bigint) AS score
    FROM {{export_readings}} JOIN {{export_plain_numbers}} AS plain USING (row_id)
    WHERE signup IS NOT NULL AND score IS NOT NULL
)
SELECT signup_year, score AS csat, coalesce(n, 0) AS row_count, 100 * row_count / size AS share_pct
FROM (SELECT *, unnest((SELECT list(DISTINCT score) FROM scores)) AS score
      FROM (SELECT signup_year, count(*) AS size FROM scores GROUP BY ALL))
LEFT JOIN (SELECT signup_year, score, count(*) AS n FROM scores GROUP BY ALL) USING (signup_year, score)
