"""Forecasting and other models trained on the stock history."""
