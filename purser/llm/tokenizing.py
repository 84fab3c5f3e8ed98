"""Pretrained tokenizers wrapped for use in Spark tasks. No tokenizer is trained here."""

import hashlib
import json
import os
import re
from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from purser.llm.arrays import (
    byte_offsets,
    concat_bytes,
    lengths_to_offsets,
    lookup_indices,
    strings_from_offsets,
    text_slices,
)

# The vocabulary is shipped to every executor, so larger files are rejected.
MAX_FILE_BYTES = 64 << 20

# Batch size, in bytes, for encoding texts.
_SLICE_BYTES = 2 << 20

# Each task caches token ids per word until the cached words reach this size in bytes.
_REMEMBERED_BYTES = 4 << 20

# Batch limits for uncached words: maximum words per line and lines per tokenizer call.
_WORDS_PER_LINE = 64
_LINES_PER_CALL = 16

_SPACE, _COMMA, _PERIOD = b" ,."
_ID_LIST = pa.list_(pa.int32())


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a Hugging Face tokenizers `.json` file or a SentencePiece `.model` file."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> "TokenizerFile":
        """Read a tokenizer file by path, or by name from `folder` (default: `$TOKENIZER_DIR`)."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", "."), name)
        if path.suffix not in (".json", ".model"):
            raise ValueError(f"{path} is neither a .json nor a .model tokenizer")
        if path.stat().st_size > MAX_FILE_BYTES:
            raise ValueError(f"{path} is larger than {MAX_FILE_BYTES} bytes")
        return cls(path.suffix, path.read_bytes())

    @property
    def version(self) -> str:
        """A digest of the file contents and the tokenizer library version."""
        library = tokenizers if self.suffix == ".json" else sentencepiece
        library_version = f"{library.__name__} {library.__version__}\n".encode()
        return hashlib.sha256(library_version + self.content).hexdigest()

    def encoder(self) -> "Encoder":
        """Load the tokenizer. Called once per task."""
        if self.suffix == ".model":
            return _SentencePieceEncoder(self.content)
        use_word_encoder = _supports_word_encoding(json.loads(self.content))
        return (_WordEncoder if use_word_encoder else _TextEncoder)(self.content)


class Encoder(ABC):
    """Encodes whole texts as token ids, without added special tokens, truncation or padding."""

    @abstractmethod
    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return a list of 32-bit token ids for each text."""

    def encode_slices(
        self, texts: pa.Array, end_id: int | None = None
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the row slice, flattened token ids and per-row token counts for each batch."""
        for row_slice in text_slices(texts, _SLICE_BYTES):
            encoded = self.encode(texts[row_slice])
            ids = encoded.flatten().to_numpy()
            lengths = encoded.value_lengths().to_numpy().astype(np.int64)
            if end_id is not None:
                ids = np.insert(ids, np.cumsum(lengths), end_id)
                lengths = lengths + 1
            yield row_slice, ids, lengths


class _SentencePieceEncoder(Encoder):
    def __init__(self, content: bytes):
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=content)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(
            self._processor.encode(texts.to_pylist(), num_threads=1), _ID_LIST
        )


class _TextEncoder(Encoder):
    def __init__(self, content: bytes):
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        lines = texts.to_pylist()
        id_lists = (
            encoding.ids
            for start in range(0, len(lines), _LINES_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                lines[start : start + _LINES_PER_CALL], add_special_tokens=False
            )
        )
        return pa.array(id_lists, _ID_LIST)


class _WordEncoder(_TextEncoder):
    """Caches a byte-level tokenizer's output per word, producing the same ids much faster."""

    def __init__(self, content: bytes):
        super().__init__(content)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], _ID_LIST)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data = concat_bytes(texts)
        text_offsets = byte_offsets(texts)
        is_split_point = _find_safe_split_points(data)
        is_split_point[text_offsets] = True
        split_points = np.flatnonzero(is_split_point)
        words = strings_from_offsets(data, split_points).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        id_offsets = ids.offsets.take(np.searchsorted(split_points, text_offsets))
        return pa.ListArray.from_arrays(id_offsets, ids.values)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        indices = lookup_indices(self._words, words)
        is_cache_miss = indices < 0
        new_words = words.filter(is_cache_miss)
        indices[is_cache_miss] = len(self._words) + np.arange(len(new_words))
        word_ids = pa.concat_arrays([self._word_ids, self._encode_words(new_words)])
        if self._words.nbytes < _REMEMBERED_BYTES:
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, new_words]),
                word_ids,
            )
        return word_ids.take(indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words as concatenated lines, then split the ids at the words' byte offsets."""
        data = concat_bytes(words)
        offsets = byte_offsets(words)
        is_line_break = ~_find_safe_split_points(data)[offsets]
        is_line_break[::_WORDS_PER_LINE] = True
        ids = (
            super().encode(strings_from_offsets(data, offsets[is_line_break])).flatten()
        )
        token_offsets = lengths_to_offsets(self._token_bytes[ids.to_numpy()])
        return pa.ListArray.from_arrays(
            np.searchsorted(token_offsets, offsets).astype("i4"), ids
        )


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets in UTF-8 text that are guaranteed token boundaries.

    An offset is safe between a visible character and a space, or between a letter and a comma or
    period. Only one- and two-byte characters are considered.
    """
    before, after = data[:-1], data[1:]
    visible = (before > _SPACE) & (before < 0x7F)
    visible[1:] |= (data[:-2] >= 0xC3) & (data[:-2] < 0xE0)
    letter = ((before | 0x20) - np.uint8(ord("a"))) < 26
    safe = np.zeros(len(data) + 1, bool)
    safe[1:-1] = visible & (after == _SPACE) | letter & (
        (after == _COMMA) | (after == _PERIOD)
    )
    return safe


def _supports_word_encoding(config: dict) -> bool:
    """Return whether a tokenizer preserves every byte and respects `_find_safe_split_points`."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(
            byte in model["vocab"]
            for byte in tokenizers.pre_tokenizers.ByteLevel.alphabet()
        )
        and all(
            re.fullmatch(r"[\w<>|/\[\]]+", token["content"], re.ASCII)
            and not any(map(token.get, ("lstrip", "rstrip", "single_word")))
            for token in config.get("added_tokens", [])
        )
    )
