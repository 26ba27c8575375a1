WITH placed AS (
    SELECT column_name, ends_with(column_name, '_eur') AS logarithmic, if(logarithmic, log10(value), value) AS x
    FROM {{export_readings}}
    UNPIVOT (value FOR column_name IN (delai_reponse_support_h, heures_usage_30j, revenu_mensuel_recurrent_eur,
                                       valeur_vie_client_eur))
    WHERE value > 0 OR NOT logarithmic
),
axes AS (
    SELECT column_name, logarithmic, min(x) AS lo, max(x) AS hi, if(lo = hi, 1, if(logarithmic, 29, 30)) AS bins
    FROM placed
    GROUP BY column_name, logarithmic
),
counts AS (
    SELECT column_name, if(lo = hi, 0, least(floor(bins * (x - lo) / (hi - lo)), bins - 1)) AS bin, count(*) AS n
    FROM placed JOIN axes USING (column_name)
    GROUP BY ALL
)
SELECT column_name, bin::integer AS bin,
       if(logarithmic, pow(10, lo + (hi - lo) * bin / bins), lo + (hi - lo) * bin / bins) AS lower_edge,
       if(logarithmic, pow(10, lo + (hi - lo) * (bin + 1) / bins), lo + (hi - lo) * (bin + 1) / bins) AS upper_edge,
       coalesce(n, 0) AS row_count
FROM (SELECT *, unnest(range(bins)) AS bin FROM axes) LEFT JOIN counts USING (column_name, bin)
