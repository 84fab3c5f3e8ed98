"""Synthetic text data for tests."""

import random

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ta", "ru", "nok"),
    "bb": ("sch", "ei", "en", "ung", "ber", "öt"),
    "cc": ("eau", "qué", "oi", "les", "vi", "ç"),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "One",
    "two WORDS",
    "É É é İ ß Σ straße",
    "no break thin\u3000wide \x1c \x85 end",
    "漢字 😀😀 á \x00 nul \ufeff mark",
    "it's  I'll 've  two  spaces,and.marks ...  \n\n tail  ",
    "before <|endoftext|> after<|endoftext|>.  <|endoftext|>",
    "x" * 5_000,
    "same same same same same same",
]


def generate_text(seed: int, num_words: int, language: str = "aa") -> str:
    """Generate reproducible random text in a synthetic language."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return (doc_id, text) rows with edge-case, typical and long texts, duplicate rows, and duplicate or null IDs."""
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(seed, 10 * seed) for seed in range(1, 25)],
        generate_text(99, 40_000),
    ]
    rows = [(7 * index - 20, text) for index, text in enumerate(texts)]
    extra_rows = [
        rows[15],
        rows[15],
        (rows[16][0], "same id"),
        (None, "no id"),
        (None, None),
    ]
    return [*rows, *extra_rows, (2**40, texts[14])]
