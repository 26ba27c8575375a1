SELECT * EXCLUDE place FROM {{churn_bands}}
