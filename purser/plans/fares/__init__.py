"""The distribution of fares and ages."""
