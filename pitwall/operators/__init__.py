"""Reusable DataFrame operators built from Spark's built-in relational operations."""
