-- Every non-null number of every account, as an exact decimal.
UNPIVOT (SELECT client_id, jeu,
                COLUMNS(* EXCLUDE (client_id, date_souscription, jour_souscription, secteur, pays, taille_entreprise,
                                   plan, couleur_theme_interface, code_datacenter, groupe_experimentation,
                                   polarite_csm, jeu))::decimal(24, 8)
         FROM accounts)
ON COLUMNS(* EXCLUDE (client_id, jeu)) INTO NAME column_name VALUE x
