"""Seasonal patterns, trends, forecasts and other estimates."""
