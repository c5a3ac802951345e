"""Forecasts, inferred attributes and recommendations learned from the network."""
