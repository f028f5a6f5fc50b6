"""Prediction, forecasting and clustering models trained on service requests."""
