"""Rating, forecasting and clustering models trained on league data."""
