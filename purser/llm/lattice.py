"""Segmentation lattices over a subword vocabulary.

Pieces are independent, so a word's probability is the sum over its segmentations of the product of
their pieces' probabilities (Kudo, "Subword regularization", 2018). The recursions run in log space
and are vectorised across spans, where a span is the range between two nodes that no piece crosses.
Long spans, such as runs of one character, are split into blocks that are processed in lockstep.
This module is the executor-side part of `likelihood`.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from purser.llm.arrays import byte_offsets, concat_bytes, text_slices
from purser.llm.tokenizing import TokenizerFile

# A lattice is built for this many bytes of words at a time.
_SLICE_BYTES = 64 << 10

# Spans over this many bytes are processed in blocks. This changes summation order, not the result.
_LONG_STRETCH = 4 << 10


@dataclass(frozen=True)
class Vocabulary:
    """Distinct subword pieces, including all single bytes, and their natural log probabilities.

    A space marks the start of a word.
    """

    pieces: tuple[bytes, ...]
    log_probs: np.ndarray

    @classmethod
    def of(cls, weights: dict[bytes, float]) -> "Vocabulary":
        """Build a vocabulary by normalising piece weights. Missing bytes get the minimum weight."""
        weights = {
            bytes([byte]): min(weights.values()) for byte in range(256)
        } | weights
        values = np.array(list(weights.values()))
        return cls(tuple(weights), np.log(values / values.sum()))

    @classmethod
    def from_file(cls, file: TokenizerFile) -> "Vocabulary":
        """Load a vocabulary from the pieces and scores of a SentencePiece model.

        Unigram model scores are log probabilities. BPE model scores are integers that only rank
        the pieces, so they are converted to probabilities using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_proto=file.content)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array(model.get_score(ids))
        if (scores == scores.round()).all():
            weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
        else:
            weights = np.exp(scores)
        pieces = [piece.replace("▁", " ").encode() for piece in model.id_to_piece(ids)]
        return cls.of(
            {p: weight for p, weight in zip(pieces, weights) if b" " not in p[1:]}
        )


class _Lattice(NamedTuple):
    """`pieces[n - 1, node]` is the n-byte piece ending at `node`. Other fields are indexed by span."""

    pieces: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    words: np.ndarray

    def layers(self, backwards: bool = False) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each depth and the nodes at that byte offset in their span, skipping long spans."""
        lengths = self.ends - self.starts
        order = np.argsort(lengths)[: np.count_nonzero(lengths <= _LONG_STRETCH)]
        starts = self.starts[order]
        lengths = lengths[order]
        depths = np.arange(1, lengths.max(initial=0) + 1)[:: -1 if backwards else 1]
        for depth, num_shorter in zip(depths, np.searchsorted(lengths, depths)):
            yield depth, starts[num_shorter:] + depth

    def long_stretches(self) -> Iterator[tuple[int, slice]]:
        """Yield the word index and node slice of each long span, excluding its start node."""
        for span in np.flatnonzero(self.ends - self.starts > _LONG_STRETCH):
            yield self.words[span], slice(self.starts[span] + 1, self.ends[span] + 1)


class Segmenter:
    """Scores words against a vocabulary. Built once per task."""

    def __init__(self, vocabulary: Vocabulary):
        self._no_piece = len(vocabulary.pieces)
        self._log_probs = np.append(vocabulary.log_probs, -np.inf)

        # Build a trie. State 0 is the dead state and 1 the root; only non-leaf states have a row.
        states, edges = {b"": 1}, []
        for piece in vocabulary.pieces:
            for length in range(1, len(piece) + 1):
                if piece[:length] not in states:
                    states[piece[:length]] = len(states) + 1
                    edges.append(
                        (states[piece[: length - 1]], piece[length - 1], len(states))
                    )
        parents, labels, children = np.array(edges).T
        internal_states, rows = np.unique(parents, return_inverse=True)
        self._row_of = np.zeros(len(states) + 1, np.int32)
        self._row_of[internal_states] = np.arange(1, len(internal_states) + 1)
        self._children = np.zeros(
            (len(internal_states) + 1, 256), np.min_scalar_type(len(states))
        )
        self._children[rows + 1, labels] = children
        self._piece_of = np.full(len(states) + 1, self._no_piece, self._children.dtype)
        self._piece_of[[states[piece] for piece in vocabulary.pieces]] = np.arange(
            self._no_piece
        )

    def log_probs(self, words: pa.Array) -> np.ndarray:
        """Return each word's natural log probability, marginalised over all segmentations."""
        totals = [np.empty(0)]
        for rows in text_slices(words, _SLICE_BYTES):
            lattice = self._lattice(words[rows])
            totals.append(
                np.bincount(lattice.words, self._forward(lattice)[lattice.ends])
            )
        return np.concatenate(totals)

    def expected_counts(self, words: pa.Array, counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, given the word frequencies in `counts`."""
        totals = np.zeros(self._no_piece + 1)
        for rows in text_slices(words, _SLICE_BYTES):
            lattice = self._lattice(words[rows])
            log_alpha = self._forward(lattice)
            # Propagate word counts back from each span's end, split among the incoming pieces.
            node_counts = np.zeros(len(log_alpha))
            node_counts[lattice.ends] = counts[rows][lattice.words]
            for depth, nodes in lattice.layers(backwards=True):
                pieces, sources, terms = self._incoming(
                    lattice, log_alpha, depth, nodes
                )
                edge_counts = node_counts[nodes] * np.exp(terms - log_alpha[nodes])
                node_counts[sources] += edge_counts[: len(sources)]
                np.add.at(totals, pieces.ravel(), edge_counts.ravel())
            for word, nodes in lattice.long_stretches():
                totals += counts[rows][word] * self._uses(
                    lattice.pieces[:, nodes], log_alpha[nodes]
                )
        return totals[:-1]

    def _lattice(self, words: pa.Array) -> _Lattice:
        # A space can only be the first byte of a piece, so no piece crosses a word boundary.
        prefixed_words = pc.binary_replace_slice(words, 0, 0, " ")
        data, layers = concat_bytes(prefixed_words), []
        max_piece_lengths = np.zeros(len(data) + 1, np.int64)
        nodes = np.arange(len(data))
        states = np.ones(len(data), np.int32)
        while len(nodes):
            states = self._children[self._row_of[states], data[nodes]]
            nodes = nodes + 1
            layers.append(np.full(len(data) + 1, self._no_piece, self._piece_of.dtype))
            layers[-1][nodes] = self._piece_of[states]
            max_piece_lengths[nodes[self._piece_of[states] != self._no_piece]] = len(
                layers
            )
            is_active = (self._row_of[states] > 0) & (nodes < len(data))
            nodes = nodes[is_active]
            states = states[is_active]

        sources = np.arange(1, len(data) + 1) - max_piece_lengths[1:]
        is_start = np.minimum.accumulate(sources[::-1])[::-1] == np.arange(len(data))
        starts = np.flatnonzero(is_start)
        word_indices = (
            np.searchsorted(byte_offsets(prefixed_words), starts, side="right") - 1
        )
        return _Lattice(
            np.stack(layers), starts, np.append(starts[1:], len(data)), word_indices
        )

    def _forward(self, lattice: _Lattice) -> np.ndarray:
        """Compute each node's forward log probability from the start of its span."""
        log_alpha = np.zeros(lattice.pieces.shape[1])
        for depth, nodes in lattice.layers():
            *_, terms = self._incoming(lattice, log_alpha, depth, nodes)
            log_alpha[nodes] = _logsumexp(terms)
        for _, nodes in lattice.long_stretches():
            log_alpha[nodes] = self._forward_in_blocks(lattice.pieces[:, nodes])
        return log_alpha

    def _forward_in_blocks(self, pieces: np.ndarray) -> np.ndarray:
        """Run the forward recursion over a span of n bytes in about 3 sqrt(n) steps.

        Each block depends only on the few boundary nodes before it. The first pass computes every
        block's transfer matrix from those nodes. Chaining the matrices gives the boundary values,
        and a final pass fills in the remaining nodes.
        """
        span_length = pieces.shape[1]
        block_size = math.isqrt(span_length) + 1
        width = np.flatnonzero((pieces != self._no_piece).any(axis=1))[-1] + 1
        padded = np.pad(
            pieces[:width], [(0, 0), (0, block_size * block_size - span_length)]
        )
        steps = padded.reshape(width, 1, block_size, block_size).transpose(3, 0, 1, 2)

        def advance(window: np.ndarray, step: np.ndarray) -> np.ndarray:
            """Advance `window[lag in bytes, source, block]` by one byte."""
            return np.concatenate(
                [[_logsumexp(window + self._log_probs[step])], window[:-1]]
            )

        log_identity = np.where(np.eye(width), 0, -np.inf)
        transfer_matrices = reduce(
            advance, steps, np.repeat(log_identity[..., None], block_size, axis=2)
        )
        boundary_values = [log_identity[0]]
        for transfer_matrix in transfer_matrices.T[:-1]:
            boundary_values.append(
                _logsumexp(transfer_matrix + boundary_values[-1][:, None])
            )

        window, log_alpha = np.transpose(boundary_values)[:, None], np.empty(
            (block_size, block_size)
        )
        for depth, step in enumerate(steps):
            window = advance(window, step)
            log_alpha[:, depth] = window[0, 0]
        return log_alpha.ravel()[:span_length]

    def _uses(self, pieces: np.ndarray, log_alpha: np.ndarray) -> np.ndarray:
        """Compute expected piece counts for one span with the forward-backward algorithm."""
        reversed_pieces = np.stack(
            [np.roll(row[::-1], shift) for shift, row in enumerate(pieces)]
        )
        forward = np.append(0, log_alpha)
        backward = np.append(0, self._forward_in_blocks(reversed_pieces))[::-1]
        piece_counts = np.zeros(self._no_piece + 1)
        for length, row in enumerate(pieces, start=1):
            piece_ids = row[length - 1 :]
            edge_log_probs = (
                forward[:-length] + self._log_probs[piece_ids] + backward[length:]
            )
            piece_counts += np.bincount(
                piece_ids, np.exp(edge_log_probs - log_alpha[-1]), len(piece_counts)
            )
        return piece_counts

    def _incoming(
        self, lattice: _Lattice, log_alpha: np.ndarray, depth: int, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the piece, source node and forward log probability of each edge into `nodes`.

        Source nodes at the start of a span are omitted, since their probability is 1.
        """
        pieces = lattice.pieces[:depth, nodes]
        sources = nodes - np.arange(1, min(depth, len(pieces) + 1))[:, None]
        terms = self._log_probs[pieces]
        terms[: len(sources)] += log_alpha[sources]
        return pieces, sources, terms


def _logsumexp(terms: np.ndarray) -> np.ndarray:
    """Sum probabilities in log space along the first axis."""
    max_term = terms.max(axis=0, initial=np.finfo(float).min)
    with np.errstate(divide="ignore"):
        return max_term + np.log(np.exp(terms - max_term).sum(axis=0))
