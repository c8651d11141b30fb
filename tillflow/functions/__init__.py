"""Column expressions shared across domains."""
