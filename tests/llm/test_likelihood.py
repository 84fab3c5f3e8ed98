import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from purser.llm import lattice
from purser.llm.lattice import Segmenter, Vocabulary
from purser.llm.likelihood import score_documents
from purser.llm.tokenizing import TokenizerFile
from tests.compare import assert_same_rows
from tests.llm.texts import make_edge_case_rows, generate_text

SMALL_VOCABULARY = Vocabulary.of(
    {b" ": 3, b" a": 5, b"a": 4, b"b": 2, b"ab": 6, b"aba": 1, "é".encode(): 2}
)
WORDS = ["a", "abab", "ababa", "bé", "zab", "aaaaaaa"]


def segmentations(data):
    if not data:
        yield []
    for piece_id, piece in enumerate(SMALL_VOCABULARY.pieces):
        if data.startswith(piece):
            yield from ([piece_id, *rest] for rest in segmentations(data[len(piece) :]))


def weighted_segmentations(word):
    paths = segmentations(f" {word}".encode())
    return [(path, math.exp(SMALL_VOCABULARY.log_probs[path].sum())) for path in paths]


def reference_tokens(text):
    return [word.decode() for word in (text or "").encode().lower().split()] + [None]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file(TokenizerFile.read("piece_bpe_32k.model"))


@pytest.fixture(params=[0, 3, 1_000])
def any_stretch_limit(request, monkeypatch):
    """Vary the length threshold so that all, some or no lattice spans are treated as long."""
    monkeypatch.setattr(lattice, "_LONG_STRETCH", request.param)


def test_forward_algorithm_sums_over_all_segmentations(any_stretch_limit):
    expected = [
        math.log(sum(p for _, p in weighted_segmentations(word))) for word in WORDS
    ]
    assert Segmenter(SMALL_VOCABULARY).log_probs(pa.array(WORDS)) == pytest.approx(
        expected
    )


def test_expected_counts_weight_segmentations_by_probability(any_stretch_limit):
    expected = np.zeros(len(SMALL_VOCABULARY.pieces))
    counts = np.arange(1, len(WORDS) + 1)
    for word, count in zip(WORDS, counts):
        paths = weighted_segmentations(word)
        for path, probability in paths:
            np.add.at(expected, path, count * probability / sum(p for _, p in paths))
    assert Segmenter(SMALL_VOCABULARY).expected_counts(
        pa.array(WORDS), counts
    ) == pytest.approx(expected)


def test_long_word_does_not_underflow():
    [log_prob] = Segmenter(SMALL_VOCABULARY).log_probs(pa.array(["z" * 20_000]))
    piece_log_probs = dict(zip(SMALL_VOCABULARY.pieces, SMALL_VOCABULARY.log_probs))
    assert log_prob == pytest.approx(
        piece_log_probs[b" "] + 20_000 * piece_log_probs[b"z"]
    )


def test_blockwise_computation_matches_bytewise(vocabulary, monkeypatch):
    words = pa.array(
        ["a" * 5_000, "x" + "-" * 4_900 + "y" + "=" * 4_200, "word", "ha" * 2_500]
    )
    segmenter = Segmenter(vocabulary)
    counts = np.array([1, 2, 3, 4])
    log_probs = segmenter.log_probs(words)
    piece_counts = segmenter.expected_counts(words, counts)
    monkeypatch.setattr(lattice, "_LONG_STRETCH", 10_000)
    assert log_probs == pytest.approx(segmenter.log_probs(words), rel=1e-12)
    assert np.allclose(piece_counts, segmenter.expected_counts(words, counts))


def test_expected_counts_cover_every_byte_of_megabyte_word(vocabulary):
    piece_counts = Segmenter(vocabulary).expected_counts(
        pa.array(["a" * 1_000_000]), np.ones(1)
    )
    assert piece_counts @ list(map(len, vocabulary.pieces)) == pytest.approx(
        1_000_001, rel=1e-5
    )


@pytest.mark.parametrize("frequent_words", [0, 40, 200_000])
def test_scores_match_reference_implementation(documents, vocabulary, frequent_words):
    rows = [
        *make_edge_case_rows(),
        (1, " ".join(["é" * 32, "é" * 33, "é" * 34] * 2_000)),
    ]
    held_out_mask = [doc_id is not None and doc_id % 3 == 0 for doc_id, _ in rows]
    counts = Counter(
        t
        for row, held_out in zip(rows, held_out_mask)
        if not held_out
        for t in reference_tokens(row[1])
    )
    total = counts.total()
    segmenter = Segmenter(vocabulary)
    eos_prob = (counts[None] + 1) / (total + 2)

    def expected_row(doc_id, text, held_out):
        tokens = reference_tokens(text)
        baseline = sum(
            math.log10((counts[t] + 0.5) / (total + (len(counts) + 1) / 2))
            for t in tokens
        )
        words_log_prob = segmenter.log_probs(
            pa.array(tokens[:-1], pa.string())
        ).sum() / math.log(10)
        score = (
            float(words_log_prob)
            + (len(tokens) - 1) * math.log10(1 - eos_prob)
            + math.log10(eos_prob)
        )
        return (
            doc_id,
            held_out,
            len(tokens),
            sum(t in counts for t in tokens),
            total,
            baseline,
            score,
        )

    scored_df = score_documents(
        documents(rows),
        vocabulary,
        col("doc_id") % 3 == 0,
        adaptation_passes=0,
        frequent_words=frequent_words,
    )
    assert_same_rows(
        scored_df,
        [expected_row(*row, held_out) for row, held_out in zip(rows, held_out_mask)],
    )


def test_adaptation_uses_only_training_rows(documents, vocabulary):
    def held_out_score(extra_rows, passes):
        rows = [(seed, generate_text(seed, 500)) for seed in range(40)] + [
            (-1, generate_text(77, 50)),
            *extra_rows,
        ]
        is_held_out = col("doc_id") < 0
        scored_df = score_documents(
            documents(rows), vocabulary, is_held_out, adaptation_passes=passes
        )
        return scored_df.filter("doc_id = -1").first().score

    adapted_score = held_out_score([], passes=1)
    assert adapted_score > 0.7 * held_out_score([], passes=0)
    assert held_out_score(
        [(-2, generate_text(5, 9_000, "bb"))], passes=1
    ) == pytest.approx(adapted_score)


def test_handles_empty_training_set(documents, vocabulary):
    assert score_documents(documents([]), vocabulary, lit(False)).collect() == []
    row = score_documents(documents([(1, "a b")]), vocabulary, lit(True)).first()
    assert row[:6] == (1, True, 3, 0, 0, pytest.approx(0)) and row.score < 0
