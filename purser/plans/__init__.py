"""Queries grouped by subject. Most have an equivalent .sql file alongside them."""
