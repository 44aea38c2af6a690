"""Column expressions and shared Arrow helpers for UDFs."""
