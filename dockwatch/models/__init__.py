"""Statistical models: risk, forecasts, station types, demand and refill targets."""
