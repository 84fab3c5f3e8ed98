"""Candidate PII span generation and feature extraction.

The patterns use possessive quantifiers and only match at the start of a character run, so they
take linear time and avoid stack growth on any input.
"""

import operator
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    isnotnull,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    struct,
    substring,
    transform,
    when,
)

from purser.llm.columns import bind_once, prefix_scan

_CONTEXT_BEFORE = 40
_CONTEXT_AFTER = 12


class CandidateGenerator(NamedTuple):
    """A span kind, its regex, and a cheap prefilter (`hint`) matching any text with such a span.

    If `rule` is set, matches that pass it are always treated as PII and the rest are dropped.
    Otherwise, the model classifies the matches.
    """

    kind: str
    pattern: str
    hint: str
    rule: Callable[[Column], Column] | None = None


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return when(product > 9, product - 9).otherwise(product)

    terms = transform(
        regexp_extract_all(reverse(digits), lit("[0-9]"), 0), weight_digit
    )
    return aggregate(terms, lit(0), lambda total, term: (total + term) % 10) == 0


def _is_card(value: Column) -> Column:
    return length(_extract_digits(value)).between(16, 19) & _passes_luhn(
        _extract_digits(value)
    )


def _is_ip(value: Column) -> Column:
    return ~value.rlike("[1-9][0-9]{3}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9]")


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(8, 15)


_EMAIL_LOCAL_PART = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
_OBFUSCATED_AT = r"(?: ?[\[({](?i:at)[\])}] ?| @ )"
_OBFUSCATED_DOT = r"(?: ?[\[({](?i:dot)[\])}] ?| (?i:dot) |\.)"

# Spans are emitted in this order, and the earlier kind takes precedence for identical spans.
GENERATORS = (
    CandidateGenerator(
        "email",
        _EMAIL_LOCAL_PART + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        isnotnull,
    ),
    CandidateGenerator(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]", _is_ip
    ),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", "[0-9]", _is_card),
    CandidateGenerator("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+", _is_phone),
    CandidateGenerator(
        "mailbox",
        rf"{_EMAIL_LOCAL_PART}{_OBFUSCATED_AT}[A-Za-z0-9-]++(?:{_OBFUSCATED_DOT}[A-Za-z0-9-]++)++",
        r"[\[({@]",
    ),
    CandidateGenerator(
        "device",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}+){2,7}+(?![\w:])",
        ":",
    ),
    CandidateGenerator(
        "account",
        r"(?<!\w)(?:[0-9]{12,19}+|[0-9]{4}(?:[ -][0-9]{4,6}+){2,3}+"
        r"|[A-Z]{2}[0-9]{2}(?: ?[A-Z]{4})?(?: ?[0-9]){10,26}+)(?!\w)",
        "[0-9]{4}",
    ),
    CandidateGenerator(
        "identity", r"(?<![\w-])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![\w-])", "[0-9]{4}"
    ),
    CandidateGenerator(
        "birthdate",
        r"(?<![\w./-])[0-9]{1,4}(?:[./-][0-9]{1,4}+){2}(?!\w)",
        "[0-9][./-]",
    ),
    CandidateGenerator(
        "telephone",
        r"(?<![\w.-])(?:(?:\+[0-9]{1,3}[ .-]?)?\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}"
        r"|\(?[0-9]{2,5}\)?(?:[ .-][0-9]{2,8}+){1,4}|[0-9]{10,11}+)(?!\w)",
        "[0-9]{2}",
    ),
    CandidateGenerator(
        "secret", r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{16,}+={0,2}", "[0-9]"
    ),
)

# Every hint above requires one of these characters.
_PREFILTER_PATTERN = r"[0-9@:\[({]"

# Keywords in the preceding context that indicate a span's type.
_CONTEXT_PATTERNS = {
    "phone": "phone|tel|call|mobile|cell|fax|reach",
    "payment": "card|visa|mastercard|amex|iban|account|bank|pay",
    "identity": "ssn|social security|passport|tax id|national id",
    "birth": "born|birth|dob",
    "secret": "token|secret|key|password|bearer|auth",
    "device": "ipv6|mac|address|host|client",
    "reference": "order|invoice|isbn|serial|tracking|sku|part|ref|ticket|patent|timestamp|zip",
    "digest": "commit|sha|md5|checksum|hash|uuid|revision|file|http",
    "quantity": "version|pages|total|price|score|years|ratio|released|updated|population|table",
}

# Formats matched against the span text itself.
_FORMAT_PATTERNS = {
    "hexadecimal": "^[0-9A-Fa-f]+$",
    "leading_zero": r"^\(?0",
    "year": r"^(19|20)[0-9]{2}\b",
    "three_two_four": "^[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}$",
    "three_three_four": r"^\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}$",
    "country_code": "^[A-Z]{2}[0-9]{2}",
    "key_prefix": "^([a-z]{2,4}[_-]|AKIA)",
    "worded": "[a-z]{4}[/_-][a-z]{4}",
}

_CHARACTER_CLASSES = {
    "digits": "[0-9]",
    "lower": "[a-z]",
    "upper": "[A-Z]",
    "spaces": " ",
    "hyphens": "-",
    "dots": r"\.",
    "colons": ":",
    "slashes": "/",
}

CANDIDATE_SCHEMA = (
    "struct<order: int, start: int, end: int, kind: string, by_rule: boolean, "
    "value: string, before: string, after: string>"
)


def candidates(text: Column) -> Column:
    """Return each generator's leftmost non-overlapping matches. Different kinds may overlap.

    `start` and `end` are zero-based code point offsets, and `end` is exclusive.
    """
    empty_array = array().cast(f"array<{CANDIDATE_SCHEMA}>")
    match_arrays = [
        when(text.rlike(generator.hint), _matches(text, order, generator)).otherwise(
            empty_array
        )
        for order, generator in enumerate(GENERATORS)
    ]
    return when(text.rlike(_PREFILTER_PATTERN), concat(*match_arrays)).otherwise(
        empty_array
    )


def extract_features(candidate: Column) -> Column:
    """Return a numeric feature array describing a candidate's format and context."""
    value = candidate["value"]
    before = lower(candidate["before"])
    after = candidate["after"]
    features = [
        *[
            candidate["kind"] == generator.kind
            for generator in GENERATORS
            if not generator.rule
        ],
        length(value),
        *[regexp_count(value, lit(pattern)) for pattern in _CHARACTER_CLASSES.values()],
        *[value.rlike(pattern) for pattern in _FORMAT_PATTERNS.values()],
        _passes_luhn(_extract_digits(value)),
        *[
            before.rlike(rf"(?<![a-z])(?:{keywords})s?(?![a-z])")
            for keywords in _CONTEXT_PATTERNS.values()
        ],
        before.rlike("""[=:] ?["']?$"""),
        before.rlike("[#$€£] ?$"),
        after.rlike(r"^(?: ?(?:%|km|kg|ms|bytes|units|people|USD|EUR)\b|\.[a-z])"),
    ]
    return array(*[feature.cast("double") for feature in features])


def _matches(text: Column, order: int, generator: CandidateGenerator) -> Column:
    """Return a generator's matches, deriving offsets from cumulative match and gap lengths."""

    def build_spans(segments: Column) -> Column:
        values = segments["values"]
        gaps = segments["gaps"]
        offset_deltas = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(
            prefix_scan(offset_deltas, operator.add),
            lambda end, i: struct(
                lit(order).alias("order"),
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                lit(generator.kind).alias("kind"),
                lit(generator.rule is not None).alias("by_rule"),
                values[i].alias("value"),
                substring(gaps[i], -_CONTEXT_BEFORE, _CONTEXT_BEFORE).alias("before"),
                substring(gaps[i + 1], 1, _CONTEXT_AFTER).alias("after"),
            ),
        )

    segments = struct(
        regexp_extract_all(text, lit(generator.pattern), 0).alias("values"),
        split(text, generator.pattern).alias("gaps"),
    )
    spans = bind_once(segments, build_spans)
    return (
        F.filter(spans, lambda span: generator.rule(span["value"]))
        if generator.rule
        else spans
    )
