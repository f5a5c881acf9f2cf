"""Backtesting of quoting strategies against the historical trade tape."""
