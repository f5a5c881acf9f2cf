"""Discount curves, swap valuation and sensitivities to market quotes."""
