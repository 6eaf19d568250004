"""Vectorized text processing on flat arrays of code points, words or shingle hashes."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

SPACE = ord(" ")
# Matches the seed of Spark's ``xxhash64``, so hashes computed here can be joined with Spark's.
HASH_SEED = 42


def build_normalization_table(separators: Iterable[int]) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps separators to spaces."""
    table = bytearray(range(256)).lower()
    for byte in separators:
        table[byte] = SPACE
    return bytes(table)


WHITE_SPACE_TABLE = build_normalization_table(range(0x09, 0x0E))
ASCII_PUNCTUATION_TABLE = build_normalization_table(
    byte for byte in range(0x80) if not chr(byte).isalnum()
)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def build_list_array(values, row_indices: np.ndarray, num_rows: int) -> pa.ListArray:
    """Group values into one list per row. ``row_indices`` must be in ascending order."""
    offsets = lengths_to_offsets(np.bincount(row_indices, minlength=num_rows))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def build_struct_array(**fields) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def utf8_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' UTF-8 bytes, along with the text offsets."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(
    texts: pa.Array, prefix: str, suffix: str
) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with ``prefix`` and ``suffix``, and return the code points and text offsets."""
    padded = [f"{prefix}{text}{suffix}" for text in texts.to_pylist()]
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    return codes, lengths_to_offsets(list(map(len, padded)))


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts, with words indexed consecutively across the batch.

    Every word in ``data`` is followed by one space, so consecutive words form a contiguous slice.
    ``starts`` holds the words' byte offsets, and ``first`` the index of each text's first word.
    """

    data: bytes
    starts: np.ndarray
    first: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, table: bytes) -> TokenizedTexts:
        """Normalize and tokenize texts using a table from :func:`build_normalization_table`."""
        joined = b" ".join([*texts.cast(pa.binary()).to_pylist(), b""])
        normalized = np.frombuffer(joined.translate(table), np.uint8)
        keep_mask = normalized != SPACE
        word_ends = np.flatnonzero(keep_mask[:-1] & ~keep_mask[1:]) + 1
        keep_mask[word_ends] = True
        packed = normalized[keep_mask]
        text_starts = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
        word_starts = np.concatenate([[0], np.flatnonzero(packed == SPACE) + 1])
        return cls(
            packed.tobytes(), word_starts, np.searchsorted(word_ends, text_starts)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def strings(self) -> pa.Array:
        """Return all words as a flat string array."""
        buffers = pa.py_buffer(self.starts.astype(np.int32)), pa.py_buffer(self.data)
        return pc.ascii_rtrim(
            pa.StringArray.from_buffers(len(self.starts) - 1, *buffers), " "
        )

    def runs(self, start: np.ndarray, stop: np.ndarray) -> list[bytes]:
        """Return the words in each ``[start, stop)`` range, joined by spaces."""
        data = self.data
        begins = self.starts[start]
        ends = self.starts[stop] - 1
        return [data[begin:end] for begin, end in zip(begins.tolist(), ends.tolist())]

    def shingles(self, length: int, keep_short: bool = False) -> tuple[np.ndarray, ...]:
        """Return the text index, start index and unsigned XXH64 of each ``length``-word shingle.

        With ``keep_short``, a shorter text with at least one word yields a single shingle.
        """
        counts = np.maximum(self.counts - length + 1, (self.counts > 0) & keep_short)
        text_indices = np.repeat(np.arange(len(counts)), counts)
        start = concat_ranges(self.first[:-1], counts)
        ngrams = self.runs(
            start, np.minimum(start + length, self.first[text_indices + 1])
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, ngrams, repeat(HASH_SEED)), np.uint64, len(ngrams)
        )
        return text_indices, start, hashes
