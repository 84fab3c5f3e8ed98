"""Tests for the tokenizers and word statistics against a Python reference."""

import random
import statistics
import sys
from collections import Counter
from itertools import groupby
from math import log
from string import ascii_letters

import pytest

from purser.functions.words import ascii_words, unicode_words
from purser.plans.words.books import word_stats_by_book
from purser.plans.words.corpus import word_report
from purser.plans.words.table_words import count_words, describe_words
from purser.plans.words.vocabulary import growth, extract_keywords
from purser.streaming.words import stream_word_count
from tests.compare import assert_same_rows
from tests.tables import SAMPLE_LINES


def plain_ascii_words(text):
    runs = groupby(text, lambda character: character in ascii_letters)
    return ["".join(run).lower() for is_word, run in runs if is_word]


def plain_unicode_words(text):
    return "".join(
        c for c in text.lower() if c.isalnum() or c == "_" or c.isspace()
    ).split()


def test_tokenizers_treat_punctuation_and_digits_differently(evaluate):
    texts = ["Don't well-known x_1 É", "?!", "", None]
    assert evaluate(ascii_words, texts) == [
        ["don", "t", "well", "known", "x"],
        [],
        [],
        None,
    ]
    assert evaluate(unicode_words, texts) == [
        ["dont", "wellknown", "x_1", "é"],
        [],
        [],
        None,
    ]


@pytest.mark.parametrize(
    "tokenizer, plain",
    [(ascii_words, plain_ascii_words), (unicode_words, plain_unicode_words)],
)
def test_tokenizer_matches_python_reference_on_random_text(evaluate, tokenizer, plain):
    # Synthetic fuzz input: random strings drawn from the characters in the edge-case lines.
    rng = random.Random(0)
    characters = sorted(set("".join(SAMPLE_LINES)) | set("\0\r\n"))
    texts = SAMPLE_LINES + ["".join(rng.choices(characters, k=30)) for _ in range(1000)]
    assert evaluate(tokenizer, texts) == list(map(plain, texts))


def test_all_unicode_whitespace_separates_words(evaluate):
    spaces = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]
    assert evaluate(unicode_words, [f"a{space}b" for space in spaces]) == [
        ["a", "b"]
    ] * len(spaces)


def test_columns_are_tokenized_separately_regardless_of_name(frame):
    df = frame(
        [("ab", "Cd", 7), (None, "ab NaN", None)], "`a.b` string, line string, n int"
    )
    assert dict(count_words(df).collect()) == Counter(["ab", "cd", "ab", "nan"])


def test_length_statistics_match_the_statistics_module(frame):
    lengths = [len(word) for line in SAMPLE_LINES for word in plain_ascii_words(line)]
    stats = (
        statistics.fmean(lengths),
        statistics.median_low(lengths),
        statistics.stdev(lengths),
    )
    assert_same_rows(
        describe_words(frame(zip(SAMPLE_LINES), "cell string")),
        [(len(lengths), *stats)],
    )


@pytest.mark.parametrize(
    "line, report",
    [
        ("a bb ccc dddddddddd", "WordMean: 4.0000\nWordMedian: 2.0\nWordSD: 4.0825"),
        ("one", "WordMean: 3.0000\nWordMedian: 3.0\nWordSD: null"),
        ("...", "WordMean: null\nWordMedian: 0.0\nWordSD: null"),
    ],
)
def test_report_text(frame, line, report):
    assert word_report(frame([(line,)], "line string")).select("report").collect() == [
        (report,)
    ]


def test_books_can_be_read_from_text_file_directory(spark, tmp_path):
    (tmp_path / "book_lines").mkdir()
    for name, text in {"one.txt": "To be,\r\n\nto go", "two.txt": "* * *"}.items():
        (tmp_path / "book_lines" / name).write_bytes(text.encode())
    assert_same_rows(
        word_stats_by_book(spark, str(tmp_path)),
        [("one.txt", 3, 4, 3, 2.0, 2, 0.0), ("two.txt", 1, 0, 0, None, None, None)],
    )
    assert dict(stream_word_count(spark, str(tmp_path)).collect()) == {
        "to": 2,
        "be": 1,
        "go": 1,
    }


def test_vocabulary_growth_counts_word_as_new_only_on_first_occurrence(frame):
    lines = [(7, "b c c"), (2, "a B"), (2, "a"), (5, "...")]
    assert_same_rows(
        growth(frame(lines, "book_id bigint, line string")),
        [(2, 3, 2, 3, 2), (5, 0, 0, 3, 2), (7, 3, 1, 6, 3)],
    )


def test_keywords_exclude_words_with_equal_frequency_across_books(frame):
    counts = [
        (1, "the", 6),
        (1, "sail", 4),
        (2, "the", 6),
        (2, "oar", 3),
        (2, "mast", 1),
    ]
    keywords_df = extract_keywords(
        frame(counts, "book_id bigint, word string, count bigint"), per_book=1
    )
    assert_same_rows(
        keywords_df, [(1, 1, "sail", 4, 4, 8 * log(2)), (2, 1, "oar", 3, 3, 6 * log(2))]
    )
