SELECT row_number() OVER (ORDER BY lifetime_value_eur DESC NULLS LAST, client_id)::integer AS position,
       client_id, pays, plan, probability, lifetime_value_eur
FROM accounts JOIN {{stream_latest_scores}} USING (client_id)
WHERE alert
QUALIFY position <= 100
