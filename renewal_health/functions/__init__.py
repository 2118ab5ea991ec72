"""Column expressions: cleaning of text cells and the business rules."""
