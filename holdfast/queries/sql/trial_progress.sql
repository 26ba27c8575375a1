SELECT run_id, search_id, objectif, trial, score, sign * max(sign * score) OVER runs AS best_so_far,
       coalesce(sign * score > coalesce(max(sign * score) OVER (runs ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                                        '-inf'), false) AS improves
FROM {{scored_trials}}
WINDOW runs AS (PARTITION BY search_id, objectif ORDER BY trial NULLS LAST, run_id)
