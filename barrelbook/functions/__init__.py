"""Column expressions for parsing dirty text and for exact production arithmetic."""
