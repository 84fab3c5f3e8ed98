"""ASCII and Unicode tokenizers that convert text to an array of words.

Both first normalise the text to space-separated words, because splitting on a fixed character
is several times cheaper than matching every word with a regex.
"""

from collections.abc import Callable
from string import ascii_letters, ascii_lowercase

from pyspark.sql import Column
from pyspark.sql.functions import array_remove, lower, regexp_replace, split

Tokenizer = Callable[[Column], Column]

# Whitespace: Unicode separators and the control characters that delimit lines or fields.
_SPACE = r"\p{Z}\t-\r\x1c-\x1f\x85"
_WORD_CHARACTERS = r"\p{L}\p{N}_"

# Explicitly listed characters need only one table lookup, so most skip the Unicode class checks.
_UNCOMMON = f"[^{ascii_lowercase} ]"


def ascii_words(text: Column) -> Column:
    """Tokenize text into lowercase runs of ASCII letters: "Don't" yields "don" and "t".

    Lowercasing happens after filtering because it maps some non-ASCII letters to ASCII.
    """
    return _split_on_spaces(lower(regexp_replace(text, f"[^{ascii_letters} ]+", " ")))


def unicode_words(text: Column) -> Column:
    """Split text on whitespace into lowercase tokens of letters, numbers and underscores.

    Other characters are removed rather than treated as separators: "Don't" yields "dont".
    """
    cleaned = regexp_replace(
        lower(text), f"[{_UNCOMMON}&&[^{_WORD_CHARACTERS}{_SPACE}]]", ""
    )
    return _split_on_spaces(regexp_replace(cleaned, f"[{_UNCOMMON}&&[{_SPACE}]]", " "))


def _split_on_spaces(text: Column) -> Column:
    return array_remove(split(text, " "), "")


TOKENIZERS: dict[str, Tokenizer] = {"ascii": ascii_words, "unicode": unicode_words}
