"""Word counts and word-length statistics for tables and plain text."""
