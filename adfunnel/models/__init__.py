"""Statistical models fitted on Spark: attribution, propensity, forecasts, segments and budgets."""
