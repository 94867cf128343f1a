"""Column expressions for row-level and scalar logic."""
