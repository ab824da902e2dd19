"""Predict the winning bloc per commune: data validation, features, classifiers and forecasts."""
