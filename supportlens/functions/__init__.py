"""Column expressions shared by many reports."""
