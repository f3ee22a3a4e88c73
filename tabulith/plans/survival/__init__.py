"""Exploratory analysis and survival prediction for passenger records."""
