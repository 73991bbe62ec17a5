"""Reusable DataFrame operators that take column names and rules as arguments."""
