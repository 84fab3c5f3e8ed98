"""Value-level cleaning. Each step is a single projection, regardless of the number of columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, raise_error, trim, when

from purser.functions.cells import (
    MISSING_MARKERS,
    is_invalid_number,
    null_if_missing,
    parse_number,
)


def normalize_nulls(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    markers: Sequence[str] = MISSING_MARKERS,
) -> DataFrame:
    """Replace missing-value markers with null in the given columns (all columns by default)."""
    names = df.columns if columns is None else columns
    return df.withColumns({name: null_if_missing(col(name), markers) for name in names})


def cast_columns(
    df: DataFrame, types: Mapping[str, str], on_error: str = "null"
) -> DataFrame:
    """Cast string columns to numeric types.

    Missing values become null. Unparseable values also become null, unless `on_error` is "fail",
    in which case the first one fails the job.
    """
    if on_error not in ("null", "fail"):
        raise ValueError(f'on_error is "null" or "fail", not {on_error!r}')

    def cast_column(name: str, dtype: str) -> Column:
        raw = col(name)
        parsed = parse_number(raw, dtype)
        if on_error == "null":
            return parsed
        error = raise_error(concat(lit(f"unreadable {name}: "), raw))
        return when(is_invalid_number(raw, dtype), error).otherwise(parsed)

    return df.withColumns(
        {name: cast_column(name, dtype) for name, dtype in types.items()}
    )


def canonicalize(
    df: DataFrame, lower: Sequence[str] = (), upper: Sequence[str] = ()
) -> DataFrame:
    """Trim the given columns and convert them to lowercase or uppercase."""
    lowercased = {name: F.lower(trim(name)) for name in lower}
    return df.withColumns(lowercased | {name: F.upper(trim(name)) for name in upper})
