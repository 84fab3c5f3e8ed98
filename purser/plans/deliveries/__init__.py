"""Parsing, validation and schema inference for delivered CSV files."""
