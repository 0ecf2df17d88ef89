"""Column expressions shared by all sources."""
