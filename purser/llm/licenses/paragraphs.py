"""Paragraph splitting and word n-gram extraction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    inline,
    isnotnull,
    lit,
    lower,
    regexp_extract_all,
    replace,
    split,
    stack,
    when,
    xxhash64,
)

# A line break ends a paragraph unless it wraps a sentence: the line ends in a letter or a comma,
# and the next starts in lowercase or, after a line of at least 50 characters, with any word.
_UNTERMINATED_LINE = r"(?<=[\p{L},][ \r]?\n)"
_COMMENT_MARKS = r"[ \t#*/;-]*+"
_CONTINUATION = (
    rf"{_COMMENT_MARKS}\p{{Ll}}|(?<=[^\n]{{50}}\n){_COMMENT_MARKS}[\p{{L}}\p{{N}}(\x22]"
)
_PARAGRAPH_BREAK = rf"\n(?!{_UNTERMINATED_LINE}(?:{_CONTINUATION}))"

_WORD = r"[a-z0-9\x{C0}-\x{1FFF}]+"


def paragraphs_of(text: Column) -> Column:
    """Split a text into paragraphs, keeping lines wrapped mid-sentence together."""
    return split(text, _PARAGRAPH_BREAK)


def explode_ngrams(df: DataFrame, text: Column, *keep_cols: str) -> DataFrame:
    """Return one row per word unigram, bigram and trigram, with its hash (`gram`) and `size`.

    Case and punctuation are ignored, and "licence" is normalised to "license".
    """
    normalised_text = replace(lower(text), lit("licenc"), lit("licens"))
    words_df = df.select(
        *keep_cols, regexp_extract_all(normalised_text, lit(_WORD), 0).alias("words")
    )
    word_cols = ["first", "second", "third"]
    shifted = [
        F.slice("words", i, F.size("words")).alias(name)
        for i, name in enumerate(word_cols, 1)
    ]
    windows_df = words_df.select(*keep_cols, inline(arrays_zip(*shifted)))
    stack_exprs = [
        expr
        for size, last_col in enumerate(word_cols, 1)
        for expr in (when(isnotnull(last_col), xxhash64(*word_cols[:size])), lit(size))
    ]
    ngrams_df = windows_df.select(
        *keep_cols, stack(lit(len(word_cols)), *stack_exprs).alias("gram", "size")
    )
    return ngrams_df.filter(isnotnull("gram"))
