"""Cost, health and forecasts of load and maintenance runs."""
