"""Column expressions: the declared value rules and the JSON object check."""
