"""Models trained on vendor rates and store data: forecasts, regimes, errors and revisions."""
