-- Every non-blank category value, lower-cased, with its code if it has one.
SELECT row_id, column_name, word, code
FROM (SELECT row_id, column_name, lower(raw) AS word
      FROM {{export_text}}
      UNPIVOT (raw FOR column_name IN (jour_souscription, secteur, pays, taille_entreprise, plan,
                                       couleur_theme_interface, groupe_experimentation)))
LEFT JOIN {{category_words}} USING (column_name, word)
