"""Column expressions for feature engineering."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    isnan,
    lit,
    log1p,
    regexp_extract,
    rint,
    substring,
    trim,
    when,
)


def sum_with_constant(columns: Sequence[Column], constant: int) -> Column:
    """Sum the columns and a constant as a 32-bit int. Return null on overflow or any null input."""
    return sum((column.cast("bigint") for column in columns), lit(constant)).try_cast(
        "int"
    )


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def extract(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract and trim a group from the first match; empty if no match, null for null input."""
    return trim(regexp_extract(text, pattern, group))


def bucketize(
    value: Column,
    bounds: Sequence[float],
    labels: Sequence[str],
    null_label: str | None = None,
) -> Column:
    """Return the label of the first bound greater than the value, or the last label if none is.

    Null and NaN get the last label unless `null_label` is given.
    """
    if len(labels) != len(bounds) + 1 or list(bounds) != sorted(bounds):
        raise ValueError("bands need ascending bounds and one label more than bounds")
    buckets = [when(value < bound, label) for bound, label in zip(bounds, labels)]
    if null_label is not None:
        buckets.append(when(value.isNull() | isnan(value), null_label))
    return coalesce(*buckets, lit(labels[-1]))


def first_char(text: Column, placeholder: str) -> Column:
    """Return the first code point, or `placeholder` if the text is null or equals `placeholder`."""
    return when(text != placeholder, substring(text, 1, 1)).otherwise(placeholder)


def log_scale(amount: Column) -> Column:
    """Compute ln(1 + amount), treating negative amounts as 0 and preserving nulls."""
    return log1p(when(amount < 0, 0.0).otherwise(amount))


def round_to_step(value: Column, step: float) -> Column:
    """Round the value to the nearest multiple of `step`."""
    return rint(value / step) * step


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Join the names of the true conditions with commas, in order; empty if none is true."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )
