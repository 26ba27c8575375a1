SELECT jeu, count(*) AS n, min(x) AS min_value, quantile_cont(x, 0.25) AS q1, median(x) AS median, avg(x) AS mean,
       quantile_cont(x, 0.75) AS q3, max(x) AS max_value, mean / nullif(median, 0) AS mean_to_median,
       coalesce(mean_to_median >= 2, true) AS skewed
FROM (SELECT jeu, valeur_vie_client_eur::double AS x FROM accounts WHERE valeur_vie_client_eur IS NOT NULL)
GROUP BY jeu
