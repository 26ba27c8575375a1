WITH first_rows AS (
    SELECT code, row_id, support_dedie,
           regexp_extract(replace(regexp_replace(COLUMNS('^(prix|fonctionnalites|sla|quota)_'), '[^0-9,.+-]', '', 'g'),
                                  ',', '.'), '^[+-]?(\d+\.?\d*|\.\d+)$')
    FROM plan_catalog
    JOIN {{category_words}} ON column_name = 'plan' AND word = lower(trim(plan))
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY row_id) = 1
)
SELECT code AS plan,
       try_cast(prix_mensuel_par_siege_eur AS decimal(8, 2)) AS prix_mensuel_par_siege_eur,
       try_cast(round_even(try_cast(COLUMNS('^(fonctionnalites|sla|quota)_') AS double), 0) AS integer),
       MAP {'oui': true, 'non': false}[lower(trim(support_dedie))] AS support_dedie
FROM first_rows
