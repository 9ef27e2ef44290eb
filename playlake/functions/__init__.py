"""Column expressions for date parts, hashing, JSON parsing and text cleaning."""
