"""I/O for tables, CSV directories, external file deliveries and scratch storage."""
