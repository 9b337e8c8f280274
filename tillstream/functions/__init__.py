"""Column expressions for UTC time handling, payment rules and message serialization."""
