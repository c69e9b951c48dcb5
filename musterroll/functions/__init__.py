"""Column expressions: strict parsing, business predicates and time arithmetic."""
