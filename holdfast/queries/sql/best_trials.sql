SELECT search_id, objectif,
       row_number() OVER (PARTITION BY search_id, objectif
                          ORDER BY sign * score DESC, trial NULLS LAST, run_id)::integer AS rank,
       run_id, trial, score,
       [p.value FOR p IN params IF p.name = 'n_estimators'][-1] AS n_estimators,
       [p.value FOR p IN params IF p.name = 'max_depth'][-1] AS max_depth,
       [p.value FOR p IN params IF p.name = 'learning_rate'][-1] AS learning_rate,
       [p.value FOR p IN params IF p.name = 'seuil'][-1] AS seuil
FROM {{scored_trials}}
WHERE score IS NOT NULL
QUALIFY rank <= 5
