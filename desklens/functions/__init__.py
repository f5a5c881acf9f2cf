"""Column expressions for the formulas and text formats shared across operators."""
