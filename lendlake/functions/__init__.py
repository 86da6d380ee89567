"""Column expressions for JSON access, type conversion, UTC dates and business rules."""
