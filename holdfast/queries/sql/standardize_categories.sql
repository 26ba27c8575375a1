SELECT row_id, codes.* EXCLUDE row_id, code_datacenter
FROM (SELECT row_id, code_datacenter FROM {{export_text}})
LEFT JOIN (SELECT *
           FROM (SELECT row_id, column_name, code FROM {{export_categories}})
           PIVOT (min(code) FOR column_name IN (jour_souscription, secteur, pays, taille_entreprise, plan,
                                                couleur_theme_interface, groupe_experimentation))) AS codes
USING (row_id)
