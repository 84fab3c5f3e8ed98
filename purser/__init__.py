"""Passenger-manifest cleaning, survival reports and word statistics on PySpark."""

__version__ = "0.1.0"
