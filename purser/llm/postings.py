"""Positional postings and phrase search for a single index segment.

Word positions are zero-based and run across all documents in a segment. Each document starts with
one extra position assigned to the empty term, so that term's postings mark the document boundaries.
This is the part of `decontamination` that runs inside a task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from purser.llm.arrays import (
    bounded_slices,
    byte_offsets,
    concat_bytes,
    lengths_to_offsets,
    pack_int32,
    concat_ranges,
    split_words,
    strings_from_offsets,
)

BOUNDARY_TERM = ""

# Translation table that maps non-alphanumeric ASCII characters to spaces.
_SEPARATORS = bytes(
    b if b >= 0x80 or chr(b).isalnum() else ord(" ") for b in range(256)
)

# Number of candidate window start positions evaluated per batch.
_CANDIDATES_PER_STEP = 1 << 19

_POSITION_BITS = 32


def split_terms(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into terms and return them with their row indices.

    A term is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    """
    normalised = np.frombuffer(
        concat_bytes(texts).tobytes().translate(_SEPARATORS), np.uint8
    )
    return split_words(strings_from_offsets(normalised, byte_offsets(texts)))


def build_postings(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, pa.Array, np.ndarray]:
    """Return terms (boundary first), term counts, delta-encoded positions and words per text."""
    words, row_indices = split_terms(texts)
    lengths = np.bincount(row_indices, minlength=len(texts))
    term_ids = np.zeros(len(words) + len(texts), np.int64)
    term_ids[np.arange(len(words)) + row_indices + 1] = words.indices.to_numpy() + 1
    positions = np.sort(term_ids << _POSITION_BITS | np.arange(len(term_ids))).astype(
        np.uint32
    )

    counts = np.bincount(term_ids)
    offsets = lengths_to_offsets(counts)
    deltas = np.diff(positions, prepend=np.uint32(0))
    deltas[offsets[:-1]] = positions[offsets[:-1]]
    terms = pa.concat_arrays([pa.array([BOUNDARY_TERM]), words.dictionary])
    return terms, counts, pack_int32(deltas, offsets), lengths


class Segment:
    """A searchable subset of a segment's postings, which must include the boundary term."""

    def __init__(self, terms: pa.Array, deltas: pa.Array):
        self._terms = terms
        self._offsets = byte_offsets(deltas) // 4
        self._counts = np.diff(self._offsets)
        prefix_sums = lengths_to_offsets(concat_bytes(deltas).view("<u4"))
        self._positions = prefix_sums[1:] - np.repeat(
            prefix_sums[self._offsets[:-1]], self._counts
        )
        # Pack all postings into one sorted array; a trailing sentinel keeps searches in bounds.
        term_ids = np.repeat(np.arange(len(terms)), self._counts)
        self._keys = np.append(
            term_ids << _POSITION_BITS | self._positions, np.iinfo(np.int64).max
        )
        self._borders = self._positions[
            term_ids == pc.index(terms, BOUNDARY_TERM).as_py()
        ]

    def search(self, windows: pa.ListArray, slop: int) -> Iterator[np.ndarray]:
        """Yield batches of matches as four rows: window, document, and start and end within it.

        A window matches where its words appear in order within one document, with at most `slop`
        other words among them. Only the shortest match is returned for each start position.
        """
        lengths = windows.value_lengths().to_numpy()
        term_ids = (
            pc.index_in(windows.flatten(), value_set=self._terms)
            .fill_null(-1)
            .to_numpy()
        )
        for length in np.unique(lengths):
            window_ids = np.flatnonzero(lengths == length)
            terms = term_ids[
                lengths_to_offsets(lengths)[window_ids, None] + np.arange(length)
            ]
            has_all_terms = (terms >= 0).all(axis=1)
            window_ids = window_ids[has_all_terms]
            terms = terms[has_all_terms]
            candidate_counts = self._counts[terms].min(axis=1) * (slop + 1)
            for batch in bounded_slices(candidate_counts, _CANDIDATES_PER_STEP):
                rows, starts, ends = self._matches(terms[batch], slop)
                doc_indices = np.searchsorted(self._borders, starts) - 1
                doc_starts = self._borders[doc_indices] + 1
                matches = [
                    window_ids[batch][rows],
                    doc_indices,
                    starts - doc_starts,
                    ends - doc_starts,
                ]
                yield np.stack(matches)[
                    :, np.searchsorted(self._borders, ends) - 1 == doc_indices
                ]

    def _matches(
        self, terms: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Intersect posting lists, rarest first, shifting each back by its offset in the window."""
        by_rarity = np.argsort(self._counts[terms], axis=1)
        rarest = terms[np.arange(len(terms)), by_rarity[:, 0]]
        rows = np.repeat(np.arange(len(terms)), self._counts[rarest])
        anchors = self._positions[
            concat_ranges(self._offsets[rarest], self._counts[rarest])
        ]
        starts = ((anchors - by_rarity[rows, 0])[:, None] - np.arange(slop + 1)).ravel()
        rows = np.repeat(rows, slop + 1)[starts > 0]
        starts = starts[starts > 0]
        for offsets in by_rarity.T[1:]:
            expected = starts + offsets[rows]
            within_slop = (
                self._next(terms[rows, offsets[rows]], expected) <= expected + slop
            )
            rows = rows[within_slop]
            starts = starts[within_slop]

        # The remaining candidates have every term near its expected position; verify term order.
        ends = starts
        for offset, term_ids in enumerate(terms.T):
            ends = self._next(term_ids[rows], ends) + 1
            within_slop = ends <= starts + offset + 1 + (slop if offset else 0)
            rows = rows[within_slop]
            starts = starts[within_slop]
            ends = ends[within_slop]
        return rows, starts, ends

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after the given position.

        If there is none, the result is a position past the end of the segment.
        """
        term_prefixes = terms.astype(np.int64) << _POSITION_BITS
        next_keys = self._keys[np.searchsorted(self._keys, term_prefixes | positions)]
        return np.minimum(next_keys - term_prefixes, 1 << _POSITION_BITS)


def merge_overlaps(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans that share the same key.

    Each column is a span; the last two rows are its start and end, and the others form its key.
    """
    if not spans.size:
        return spans
    spans = spans[:, np.lexsort(spans[::-1])]
    group_prefixes = (
        np.cumsum(np.diff(spans[:-2], prepend=-1).any(axis=0)) << _POSITION_BITS
    )
    max_ends = np.maximum.accumulate(group_prefixes | spans[-1])
    run_starts = np.flatnonzero(
        (group_prefixes | spans[-2]) > np.append(-1, max_ends[:-1])
    )
    return np.vstack(
        [spans[:-1, run_starts], np.maximum.reduceat(spans[-1], run_starts)]
    )
