SELECT * FROM holdout_predictions WHERE task = 'churn' AND actual IN (0, 1) AND isfinite(predicted)
