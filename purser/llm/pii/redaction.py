"""Detection and redaction of PII spans in text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    col,
    concat,
    decode,
    encode,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from purser.llm.columns import bind_once, unique_column_name, prefix_scan, sanitize_text
from purser.llm.pii.candidates import candidates, extract_features
from purser.llm.pii.model import SpanModel

# UTF-32 allows slicing by offset without scanning characters. Decoding strips one leading BOM.
_FIXED_WIDTH_ENCODING = "UTF-32"
_UTF32_BOM = "\ufeff".encode("utf-32-be")


def detect_pii_spans(model: SpanModel, text: Column | str = "text") -> Column:
    """Return the full text's PII spans as an array of `kind`, `start`, `end`, `by_rule`, `score`.

    Valid email addresses, IP addresses, card numbers and international phone numbers are matched by
    rule and score 1. The model adds candidates that exceed their kind's threshold. Spans are
    ordered by kind and then start, use zero-based code point offsets with an exclusive `end`, and
    may overlap. Null or empty text has no spans, and rows are processed independently.
    """

    def score_candidate(candidate: Column) -> Column:
        score = when(candidate["by_rule"], 1.0).otherwise(
            model.score(extract_features(candidate))
        )
        fields = [
            candidate[name].alias(name) for name in ("kind", "start", "end", "by_rule")
        ]
        return struct(*fields, score.alias("score"))

    def is_pii(span: Column) -> Column:
        return span["by_rule"] | (span["score"] > model.threshold(span["kind"]))

    pii_spans = F.filter(
        transform(bind_once(sanitize_text(text), candidates), score_candidate), is_pii
    )
    return _drop_nested_spans(pii_spans)


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged into one placeholder named after the first. Null text and text
    without spans are returned unchanged.
    """

    def replace_spans(sorted_spans: Column, utf32: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            byte_slice = substring(utf32, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(_UTF32_BOM), byte_slice), _FIXED_WIDTH_ENCODING)

        def render_span(span: Column) -> Column:
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            with_prefix = concat(slice_text(span["reach"], span["start"]), placeholder)
            return when(span["start"] >= span["reach"], with_prefix)

        suffix = slice_text(array_max(sorted_spans["end"]), F.length(text))
        return concat(array_join(transform(sorted_spans, render_span), ""), suffix)

    def apply_redaction(sorted_spans: Column) -> Column:
        redacted = bind_once(
            encode(sanitize_text(text), _FIXED_WIDTH_ENCODING),
            lambda utf32: replace_spans(sorted_spans, utf32),
        )
        return when(size(sorted_spans) > 0, redacted).otherwise(text)

    return bind_once(_sort_spans(spans), apply_redaction)


def redact(docs_df: DataFrame, model: SpanModel) -> DataFrame:
    """Redact PII in the `text` column, preserving all rows and columns.

    If an `n_chars` column exists, it is recomputed for rows whose text changes.
    """
    temp_col = unique_column_name(docs_df, "redacted")
    updates = {"text": col(temp_col)}
    if "n_chars" in docs_df.columns:
        length = F.length(temp_col).cast(docs_df.schema["n_chars"].dataType)
        updates["n_chars"] = when(col(temp_col) != docs_df["text"], length).otherwise(
            docs_df["n_chars"]
        )
    redacted_df = docs_df.withColumn(
        temp_col, redact_spans(col("text"), detect_pii_spans(model))
    )
    return redacted_df.withColumns(updates).drop(temp_col)


def _drop_nested_spans(spans: Column) -> Column:
    """Drop model-detected spans that are contained in another span."""
    filtered = F.filter(
        _sort_spans(spans), lambda s: s["by_rule"] | (s["end"] > s["reach"])
    )
    in_original_order = sort_array(
        transform(filtered, lambda s: struct(s["place"], s.alias("span")))
    )
    return transform(
        in_original_order, lambda entry: entry["span"].dropFields("place", "reach")
    )


def _sort_spans(spans: Column) -> Column:
    """Sort spans by start, longest first.

    Adds `place`, the original index, and `reach`, the maximum `end` of all preceding spans.
    """

    def sort_key(span: Column, index: Column) -> Column:
        indexed_span = span.withField("place", index).alias("span")
        return struct(span["start"], -span["end"], index, indexed_span)

    def add_prev_max_end(sorted_spans: Column) -> Column:
        max_ends = concat(array(lit(0)), prefix_scan(sorted_spans["end"], greatest))
        prev_max_ends = F.slice(max_ends, 1, size(sorted_spans))
        return zip_with(
            sorted_spans, prev_max_ends, lambda span, end: span.withField("reach", end)
        )

    return bind_once(sort_array(transform(spans, sort_key))["span"], add_prev_max_end)
