"""Hourly bicycle rentals: data loading, exploratory analysis and demand forecasting."""
