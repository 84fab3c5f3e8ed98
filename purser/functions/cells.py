"""Missing-value detection and numeric parsing for raw string cells."""

from collections.abc import Sequence
from math import inf

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, trim, when

# Strings treated as missing values after trimming spaces. Matching is case-sensitive.
MISSING_MARKERS = ("", "nan", "NaN", "null", "NULL", "None", "none")

# Validate with a regex, since Spark's casts also accept tabs, "inf", "1d" and hexadecimal.
_INTEGER = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"

# Fast path for plain decimals that are too short to overflow.
_PLAIN_DECIMAL = r"\A[0-9]{1,20}+(?:\.[0-9]*+)?\z"


def is_missing(cell: Column, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    """Return whether the cell is null or a missing-value marker. The result is never null."""
    return cell.isNull() | trim(cell).isin(*markers)


def null_if_missing(cell: Column, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    """Replace missing-value markers with null, leaving other values untrimmed."""
    return when(~trim(cell).isin(*markers), cell)


def parse_number(cell: Column, number_type: str) -> Column:
    """Parse the cell as an `int`, `bigint` or finite `double`, returning null if invalid.

    Common values take a fast path; only the rest need full validation.
    """
    if number_type not in ("int", "bigint", "double"):
        raise ValueError(
            f"cannot read cells as {number_type!r}: use int, bigint or double"
        )
    number = cell.try_cast(number_type)
    if number_type == "double":
        matches_fast_path = cell.rlike(_PLAIN_DECIMAL)
        is_number = cell.rlike(_DECIMAL) & (F.abs(number) < inf)
    else:
        matches_fast_path = (octet_length(cell) == 1) & cell.between("0", "9")
        is_number = cell.rlike(_INTEGER)
    return when(matches_fast_path | is_number, number)


def is_invalid_number(cell: Column, number_type: str) -> Column:
    """Return whether the cell is non-missing and cannot be parsed as `number_type`."""
    return ~is_missing(cell) & parse_number(cell, number_type).isNull()
