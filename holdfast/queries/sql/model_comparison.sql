SELECT experiment, count(*) OVER (PARTITION BY experiment) AS retained_runs, run_id,
       [m.value FOR m IN metrics IF m.name = 'test_accuracy'][-1] AS test_accuracy,
       [m.value FOR m IN metrics IF m.name = 'test_recall'][-1] AS test_recall,
       [m.value FOR m IN metrics IF m.name = 'test_false_positive_rate'][-1] AS test_false_positive_rate,
       [m.value FOR m IN metrics IF m.name = 'test_precision'][-1] AS test_precision,
       [m.value FOR m IN metrics IF m.name = 'test_roc_auc'][-1] AS test_roc_auc,
       [m.value FOR m IN metrics IF m.name = 'test_pr_auc'][-1] AS test_pr_auc,
       [m.value FOR m IN metrics IF m.name = 'test_r2'][-1] AS test_r2,
       [m.value FOR m IN metrics IF m.name = 'test_mae'][-1] AS test_mae,
       [m.value FOR m IN metrics IF m.name = 'test_rmse'][-1] AS test_rmse,
       [m.value FOR m IN metrics IF m.name = 'test_mape'][-1] AS test_mape
FROM tracking_runs
WHERE etape = 'retenu'
QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY started_at DESC, run_id DESC) = 1
