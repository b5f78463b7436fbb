"""Tokenize a batch of texts into words and word n-grams, reading directly from Arrow buffers."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from lotline.llm.arrays import (
    lengths_to_offsets,
    hash_rows,
    split_by_weight,
    expand_runs,
)

# Tasks process texts in chunks of this size to bound memory use. A longer text gets its own chunk.
CHUNK_BYTES = 1024**2

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_CONTINUATION_BITS = 0b10
_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


def byte_class(pattern: str) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern.encode(), bytes([value])) is not None
        for value in range(256)
    )


# Byte classes for word characters. The last two expect lower-cased text and treat all non-ASCII bytes as letters.
NON_SPACE = byte_class(WORD_PATTERN)
ALPHANUMERIC = byte_class(r"[0-9a-z\x80-\xFF]")
LETTERS = byte_class(r"[a-z\x80-\xFF]")


@dataclass(frozen=True)
class Words:
    """The words of several texts, as spans of ``data``. Text ``i`` has words ``bounds[i]`` up to ``bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, stable across batches. Words up to 16 bytes are read as one or two uint64s."""
        lengths = self.ends - self.starts
        uint64_view = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=1
        )
        hashes = hash_rows(
            hash_rows(uint64_view[self.starts] & _LOW_BYTE_MASKS[lengths.clip(max=8)]),
            lengths,
        )
        over_8_idx = np.flatnonzero(lengths > 8)
        next_bytes = (
            uint64_view[self.starts[over_8_idx] + 8]
            & _LOW_BYTE_MASKS[lengths[over_8_idx].clip(max=16) - 8]
        )
        hashes[over_8_idx] = hash_rows(hashes[over_8_idx], next_bytes)
        over_16_idx = over_8_idx[lengths[over_8_idx] > 16]
        spans = zip(
            self.starts[over_16_idx].tolist(),
            self.ends[over_16_idx].tolist(),
            strict=True,
        )
        hashes[over_16_idx] = np.fromiter(
            (xxh3_64_intdigest(self.data[start:end]) for start, end in spans), np.uint64
        )
        return hashes

    def encoded(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words as bytes and each word's index into them."""
        # Build one zero-copy array of alternating words and separators, with the separators marked null.
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        buffers = [b"\x55" * (len(offsets) // 8 + 1), offsets, self.data]
        interleaved = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, [pa.py_buffer(b) for b in buffers]
        )
        encoded = interleaved.dictionary_encode()
        return encoded.dictionary, encoded.indices.drop_null().to_numpy()

    def in_pieces(self, piece_bytes: int) -> Words:
        """Split every word of at least twice ``piece_bytes`` into pieces at UTF-8 character boundaries."""
        n_pieces = np.maximum((self.ends - self.starts) // piece_bytes, 1)
        if n_pieces.max(initial=1) == 1:
            return self
        (word_idx, piece_idx), data = expand_runs(n_pieces), np.frombuffer(
            self.data, np.uint8
        )
        starts = self.starts[word_idx] + piece_idx * piece_bytes
        for _ in range(3):
            starts += (piece_idx > 0) & (data[starts] >> 6 == _CONTINUATION_BITS)
        ends = np.where(
            piece_idx == n_pieces[word_idx] - 1,
            self.ends[word_idx],
            np.roll(starts, -1),
        )
        return Words(self.data, starts, ends, lengths_to_offsets(n_pieces)[self.bounds])

    def ngrams(self, n: int, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's start index and a hash of its per-word ``values``. N-grams never span texts."""
        n_starts = max(len(self) - n + 1, 0)
        starts = np.flatnonzero(self.text_of[:n_starts] == self.text_of[n - 1 :])
        return (
            starts,
            hash_rows(*(values[shift : shift + n_starts] for shift in range(n)))[
                starts
            ],
        )

    def ended(
        self, values: np.ndarray, end_token: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Insert ``end_token`` after each text's per-word ``values``, and return the result with the new text offsets.

        Rolling the result by one gives each value's predecessor, with ``end_token`` acting as the start token.
        """
        return np.insert(values, self.bounds[1:], end_token), self.bounds + np.arange(
            len(self.bounds)
        )


def split_words(texts: pa.Array, word_bytes: bytes = NON_SPACE) -> Words:
    """Split texts into maximal runs of ``word_bytes``. A null text has no words."""
    data, offsets = text_bytes(texts)
    in_word = byte_class_mask(data, word_bytes)
    word_edges = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    # Force a split where one text ends with a word and the next starts with one, so the two words do not merge.
    text_edges = np.unique(offsets[(offsets > 0) & (offsets < len(data))])
    text_edges = np.repeat(text_edges[in_word[text_edges - 1] & in_word[text_edges]], 2)
    starts, ends = (
        np.insert(word_edges, np.searchsorted(word_edges, text_edges), text_edges)
        .reshape(-1, 2)
        .T.copy()
    )
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and each text's offsets into them."""
    if not len(texts):
        return b"", np.zeros(1, np.int64)
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = filled.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(filled) + 1, 8 * filled.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def byte_class_mask(data: bytes, class_table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that belong to a ``byte_class``."""
    return np.frombuffer(data.translate(class_table), bool)


def chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into slices of about ``CHUNK_BYTES``, without splitting any text."""
    return split_by_weight(pc.binary_length(texts).fill_null(0).to_numpy(), CHUNK_BYTES)
