"""Business constants and reusable Column expressions."""
