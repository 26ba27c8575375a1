SELECT coalesce(strftime(signup, '%Y-%m'), 'unknown') AS signup_month, count(*) AS row_count
FROM {{export_readings}}
GROUP BY ALL
