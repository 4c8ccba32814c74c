"""Column expressions for dates, workforce business rules, CSV parsing and statistics."""
