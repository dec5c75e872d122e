"""Rating, forecasting and matching models that require fitting or optimisation rather than simple aggregation."""
