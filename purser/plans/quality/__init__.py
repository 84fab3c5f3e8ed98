"""Data quality checks on the raw manifest and analysis of the impact of cleaning."""
