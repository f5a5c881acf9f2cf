"""Adverse-trade classifiers: feature engineering, training, scoring and evaluation."""
