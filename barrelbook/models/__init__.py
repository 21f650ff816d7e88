"""Statistical models: decline curves, production segmentation, forecasts, outage risk, outage causes and peer groups."""
