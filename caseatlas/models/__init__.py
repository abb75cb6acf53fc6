"""Clustering, curve fitting and forecasting models."""
