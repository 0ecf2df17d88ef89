"""Data quality and job run monitoring."""
