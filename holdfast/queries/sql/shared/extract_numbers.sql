-- Every number of every training extract of the final churn model, with the extract's rank by age.
SELECT *
FROM (UNPIVOT (SELECT * EXCLUDE (row_id, client_id, folder, saved_on, file_name),
                      dense_rank() OVER (ORDER BY saved_on DESC, file_name) AS newest,
                      dense_rank() OVER (ORDER BY saved_on, file_name) AS oldest
               FROM saved_extracts
               WHERE folder = 'classification/final' AND ends_with(file_name, '_train.csv'))
      ON COLUMNS(* EXCLUDE (newest, oldest)) INTO NAME column_name VALUE x)
WHERE isfinite(x)
