WITH calls AS (
    SELECT DISTINCT call_id, coalesce(caller, 'unknown') AS caller,
           if(starts_with(endpoint, '/predict'), 'predict', 'default') AS budget, called_at
    FROM service_calls
)
SELECT caller, budget, count(*) AS calls, max(demand) AS peak_demand,
       first(called_at ORDER BY demand DESC, called_at) AS peak_at,
       count(*) FILTER (demand > if(budget = 'predict', 400, 60)) AS calls_over_limit
FROM (SELECT *,
             count(*) OVER (PARTITION BY caller, budget ORDER BY epoch_us(called_at) RANGE 59999999 PRECEDING) AS demand
      FROM calls)
GROUP BY ALL
