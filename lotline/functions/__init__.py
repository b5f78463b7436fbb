"""Column expressions for business rules that several jobs share."""
