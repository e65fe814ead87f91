"""Stock return forecasting models and their evaluation."""
