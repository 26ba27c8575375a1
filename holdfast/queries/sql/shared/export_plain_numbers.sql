-- The numeric export columns as plain number text, empty where unreadable.
SELECT row_id,
       regexp_extract(replace(regexp_replace(
           COLUMNS(* EXCLUDE (row_id, client_id, date_souscription, jour_souscription, secteur, pays,
                              taille_entreprise, plan, couleur_theme_interface, code_datacenter,
                              groupe_experimentation, commentaire_csm)),
           '[^0-9,.+-]', '', 'g'), ',', '.'), '^[+-]?(\d+\.?\d*|\.\d+)$')
FROM {{export_text}}
