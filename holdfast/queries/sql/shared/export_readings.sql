-- The signup date, company size and unrounded numbers of every exported row.
SELECT *
FROM (SELECT row_id, try_cast(COLUMNS(* EXCLUDE row_id) AS double) FROM {{export_plain_numbers}})
JOIN (SELECT row_id,
             upper(taille_entreprise) AS company_size,
             CASE WHEN date_souscription ~ '\d{4}-\d\d?-\d\d?|\d\d?/\d\d?/\d{4}|\d\d? [A-Za-z]{3} \d{4}'
                  THEN try_strptime(date_souscription, ['%Y-%m-%d', '%d/%m/%Y', '%d %b %Y'])::date END AS signup
      FROM {{export_text}}) USING (row_id)
