"""Struct sort keys for selecting rows with `min` and `max`."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import isnull, struct


def nulls_last(columns: Sequence[str]) -> Column:
    """Build a struct of the columns that sorts by each in order, with nulls last."""
    pairs = [(isnull(name).alias(f"no_{name}"), name) for name in columns]
    return struct(*[field for pair in pairs for field in pair])


def with_sort_field(sort_key: Column, name: str, value: Column) -> Column:
    """Replace one field and its null flag in a `nulls_last` struct. A null struct stays null."""
    return sort_key.withField(f"no_{name}", value.isNull()).withField(name, value)
