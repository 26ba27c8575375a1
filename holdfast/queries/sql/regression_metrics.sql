SELECT model, jeu, count(*) AS n, 1 - avg(pow(actual - predicted, 2)) / nullif(var_pop(actual), 0) AS r2,
       avg(abs(actual - predicted)) AS mae, sqrt(avg(pow(actual - predicted, 2))) AS rmse,
       100 * avg(abs(actual - predicted) / greatest(abs(actual), pow(2, -52))) AS mape, median(actual) AS median_actual,
       mae / nullif(median_actual, 0) AS mae_to_median, rmse / nullif(mae, 0) AS rmse_to_mae
FROM holdout_predictions
WHERE task = 'clv' AND isfinite(actual) AND isfinite(predicted)
GROUP BY model, jeu
