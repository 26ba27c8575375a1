WITH notes AS (
    SELECT row_id, strip_accents(lower(replace(commentaire_csm, chr(160), ' '))) AS note FROM {{export_text}}
)
SELECT row_id,
       CASE WHEN note IS NOT NULL THEN
           len([term FOR term IN ['insatisfait', 'mecontentement', 'risque', 'baisse', 'friction', 'limite', 'relance',
                                  'sollicite', 'multiples tickets', 'depart'] IF contains(note, term)])
           + len(list_intersect(regexp_split_to_array(note, '\s+'), ['peu', 'faible']))
           - len([term FOR term IN ['satisfait', 'engage', 'ambassadeur', 'actif']
                  IF contains(note, term) AND NOT regexp_matches(note, '(peu|faible)\s+\w*\s*' || term)])
       END::integer AS score,
       CASE WHEN score > 0 THEN 'ALERTE' WHEN score < 0 THEN 'POSITIF' WHEN score = 0 THEN 'NEUTRE' ELSE 'ABSENT'
       END AS polarite_csm
FROM notes
