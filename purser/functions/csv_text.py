"""Parse CSV text stored in a string column.

`from_csv` parses a single record against a fixed schema. Input files have varying schemas, so
their records are split with regexes instead. Possessive quantifiers keep matching time linear
and stack depth constant regardless of field length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    substr,
    transform,
    when,
)

# Match non-empty text up to an unquoted line break (_RECORD) or any line break (_LINE). A leading
# byte order mark is skipped.
_RECORD = r'(?:\A\x{FEFF})?+((?:[^"\r\n]++|"[^"]*+")++)'
_LINE = r"(?:\A\x{FEFF})?+([^\r\n]++)"

_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD_AFTER_COMMA = rf",({_QUOTED}(?![^,])|[^,]*+)"
_WELL_QUOTED = rf'\A(?:{_QUOTED}|[^",]*+)(?:,(?:{_QUOTED}|[^",]*+))*+\z'


def header_record(content: Column, multiline: bool = True) -> Column:
    """Return the first record of a file, or an empty string if there is none."""
    return regexp_extract(content, _RECORD if multiline else _LINE, 1)


def data_records(content: Column, multiline: bool = True) -> Column:
    """Return the records after the header, skipping empty lines."""
    records = regexp_extract_all(content, lit(_RECORD if multiline else _LINE), 1)
    return F.slice(records, 2, octet_length(content))


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes. Stray quotes are treated as literals."""
    return regexp_extract_all(concat(lit(","), record), lit(_FIELD_AFTER_COMMA), 1)


def is_well_quoted(record: Column) -> Column:
    """Return whether the record has no stray or unclosed quotes."""
    return record.rlike(_WELL_QUOTED)


def unquote_field(field: Column, keep_empty: bool = False) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes.

    An empty field becomes null, as does `""` unless `keep_empty` is set.
    """
    inner = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    is_null = field == "" if keep_empty else field.isin("", '""')
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    return when(is_null, None).when(is_quoted, inner).otherwise(field)


def parse_header_names(header: Column, ignore_underscores: bool = False) -> Column:
    """Parse a header record into lowercase column names."""
    text = replace(header, lit("_")) if ignore_underscores else header
    return transform(split_fields(text), lambda field: lower(unquote_field(field)))
