"""Column expressions: distances and display scales."""
