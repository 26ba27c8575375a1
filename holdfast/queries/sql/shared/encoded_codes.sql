-- The codes that have an indicator.
SELECT column_name, code FROM {{category_words}}
UNION ALL SELECT 'code_datacenter', unnest(['eu-w1', 'eu-w3', 'us-e1', 'ap-s1'])
UNION ALL SELECT 'polarite_csm', unnest(['ALERTE', 'NEUTRE', 'POSITIF', 'ABSENT'])
UNION ALL SELECT 'niveau_anciennete', unnest(['RECENT', 'ETABLI', 'ANCIEN'])
