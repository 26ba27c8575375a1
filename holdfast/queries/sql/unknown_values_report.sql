SELECT column_name, word AS value, count(*) AS row_count
FROM (SELECT column_name, word FROM {{export_categories}} WHERE code IS NULL
      UNION ALL
      SELECT 'date_souscription', lower(date_souscription)
      FROM {{export_text}} JOIN {{export_readings}} USING (row_id)
      WHERE signup IS NULL AND date_souscription IS NOT NULL)
GROUP BY ALL
