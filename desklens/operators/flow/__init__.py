"""Client flow: markouts, profitability, features and trade externalization."""
