-- Rows and churn per band that has at least ten rows, with the band's place in its series.
WITH labelled AS (SELECT * FROM {{export_readings}} WHERE churn IS NOT NULL),
bands AS (
    SELECT column_name, unnest(edges[:-2]) AS low, unnest(edges[2:]) AS high, unnest(labels) AS band
    FROM (VALUES ('delai_reponse_support_h', [0, 6, 12, 24, 'inf'::double], ['0-6h', '6-12h', '12-24h', '24h+']),
                 ('tickets_support_90j', [-1, 0, 2, 5, 8, 'inf'::double], ['0', '1-2', '3-5', '6-8', '9+']),
                 ('retards_paiement_12m', [-1, 0, 1, 2, 'inf'::double], ['0', '1', '2', '3+']),
                 ('csat', [0, 1, 2, 3, 4, 5], ['1', '2', '3', '4', '5']),
                 ('taille_entreprise', [0, 1, 2, 3, 4], ['TPE', 'PME', 'ETI', 'GE'])) AS t(column_name, edges, labels)
)
SELECT column_name, band, low AS place, count(*) AS row_count, sum(churn) AS churned, avg(churn) AS churn_rate,
       (SELECT avg(churn) FROM labelled) AS overall_rate
FROM (SELECT *, list_position(['TPE', 'PME', 'ETI', 'GE'], company_size)::double AS taille_entreprise FROM labelled)
UNPIVOT (x FOR column_name IN (delai_reponse_support_h, tickets_support_90j, retards_paiement_12m, csat,
                               taille_entreprise))
JOIN bands USING (column_name)
WHERE x > low AND x <= high
GROUP BY column_name, band, low
HAVING count(*) >= 10
