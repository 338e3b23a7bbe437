"""Models fitted to price bars: forecasts, factors, segments, regimes and anomaly scores."""
