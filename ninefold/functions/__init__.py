"""Column expressions for numeric parsing, name normalisation, rates, class labels, CSV parsing and geometry."""
