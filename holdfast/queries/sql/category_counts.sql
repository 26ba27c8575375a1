WITH seen AS (SELECT column_name, word, count(*) AS n FROM {{export_categories}} GROUP BY ALL)
SELECT column_name, word AS value, coalesce(n, 0) AS row_count, place::integer AS position
FROM {{category_words}} LEFT JOIN seen USING (column_name, word)
WHERE column_name IN ('jour_souscription', 'taille_entreprise', 'plan')
UNION ALL
SELECT column_name, word, n, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, word)::integer
FROM seen
WHERE column_name IN ('secteur', 'pays')
