"""DataFrame -> DataFrame operators of the market, sentiment and forecasting jobs."""
