"""Tokenize texts and extract word shape features for each token and its neighbours.

A token is a run of letters and digits, or any other single non-whitespace character. Its shape
encodes which character classes it contains and whether it directly follows the previous token.
The only lexical features are a small set of cue words.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from tidemark.llm.texts import code_points

# Words that tend to precede or follow PII, by category. Each has at most eight letters.
CUE_WORDS = {
    "title": "mr mrs ms miss dr prof madame monsieur",
    "naming": "name named signed regards",
    "street": "street st road rd avenue ave lane drive blvd",
    "secret": "password passwd pwd secret token key apikey",
    "phone": "phone tel mobile fax call",
    "link": "is was at",
}

_UPPER, _LOWER, _DIGIT, _SIGN = 1, 2, 4, 8
_FIRST_SYMBOL_SHAPE = 16 * (len(CUE_WORDS) + 1)
_NUM_SHAPES = 2 * (_FIRST_SYMBOL_SHAPE + 129)
# Inclusive upper bounds of the token length buckets, in characters.
_LENGTH_BUCKET_BOUNDS = [1, 2, 3, 4, 5, 8, 12, 15, 19, 31]
_NUM_LENGTH_BUCKETS = len(_LENGTH_BUCKET_BOUNDS) + 1
_LENGTH_TO_BUCKET = np.searchsorted(
    _LENGTH_BUCKET_BOUNDS, np.arange(_LENGTH_BUCKET_BOUNDS[-1] + 2)
)

# Each template is (relative token offset, whether to include the length bucket).
_FEATURE_TEMPLATES = [
    *((offset, False) for offset in range(-3, 4)),
    *((offset, True) for offset in (-2, 0, 2)),
]
_CONTEXT_RADIUS = max(abs(offset) for offset, _ in _FEATURE_TEMPLATES)
FEATURE_COUNT = sum(
    _NUM_SHAPES * (_NUM_LENGTH_BUCKETS if use_length else 1)
    for _, use_length in _FEATURE_TEMPLATES
)


@dataclass(frozen=True)
class Tokens:
    """The tokens of a batch of texts. Each line of a text is one sequence.

    ``owners`` holds the index of each token's text; ``starts`` and ``ends`` are code point offsets
    within that text.
    """

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    lines: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        """Tokenize the texts and extract features for each token."""
        codes, offsets = code_points(texts, "\n", "\n")
        char_classes = _build_char_class_table().take(codes)
        is_alnum = (char_classes & _UPPER + _LOWER + _DIGIT) > 0
        continues_word = is_alnum[:-1] & is_alnum[1:]
        starts = np.flatnonzero((char_classes[1:] > 0) & ~continues_word) + 1
        ends = np.flatnonzero((char_classes[:-1] > 0) & ~continues_word) + 1

        shapes = 2 * _compute_base_shapes(codes, char_classes, starts, ends) + (
            char_classes[starts - 1] > 0
        )
        length_buckets = _LENGTH_TO_BUCKET.take(ends - starts, mode="clip")
        text_ids = _segment_indices(starts, offsets)
        line_ids = _segment_indices(starts, np.flatnonzero(codes == ord("\n")))
        text_starts = offsets[text_ids] + 1
        return cls(
            text_ids,
            starts - text_starts,
            ends - text_starts,
            line_ids,
            _extract_features(shapes, length_buckets, line_ids),
        )

    @property
    def line_lengths(self) -> np.ndarray:
        """The number of tokens in each sequence."""
        return np.bincount(self.lines)


def _segment_indices(positions: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Map sorted positions to the indices of the segments delimited by ``boundaries``."""
    counts = np.diff(np.searchsorted(positions, boundaries))
    return np.repeat(np.arange(len(counts)), counts)


@cache
def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class, with 0 for whitespace."""
    all_chars = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    checks = (
        np.strings.isspace,
        np.strings.isdecimal,
        np.strings.isupper,
        np.strings.isalpha,
    )
    char_classes = np.select(
        [check(all_chars) for check in checks], [0, _DIGIT, _UPPER, _LOWER], _SIGN
    )
    return char_classes.astype(np.uint8)


@cache
def _packed_cues() -> tuple[np.ndarray, np.ndarray]:
    """Return the cue words packed as sorted little-endian integers, and their group IDs."""
    cues = sorted(
        (int.from_bytes(word.encode(), "little"), group)
        for group, words in enumerate(CUE_WORDS.values(), start=1)
        for word in words.split()
    )
    packed, groups = zip(*cues)
    return np.array(packed, np.uint64), np.array(groups)


def _lookup_cue_groups(
    codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    lowercased = np.minimum(codes, 255).astype(np.uint8).tobytes().lower() + bytes(8)
    byte_windows = np.ndarray(len(codes), "<u8", lowercased, strides=1)
    unused_bits = (64 - 8 * np.minimum(lengths, 8)).astype(np.uint64)
    packed = byte_windows[starts] << unused_bits >> unused_bits
    cues, groups = _packed_cues()
    indices = np.searchsorted(cues[:-1], packed)
    return groups[indices] * ((cues[indices] == packed) & (lengths <= 8))


def _compute_base_shapes(
    codes: np.ndarray, char_classes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute the base shape ID of each token.

    A word's shape encodes its character classes, initial capital and cue group. A symbol's shape
    encodes its code point, with all non-ASCII symbols sharing one shape.
    """
    first_class = char_classes[starts]
    cue_groups = _lookup_cue_groups(codes, starts, ends - starts)
    word_shapes = (
        np.bitwise_or.reduceat(char_classes, starts)
        + 8 * (first_class == _UPPER)
        + 16 * cue_groups
    )
    return np.where(
        first_class == _SIGN,
        _FIRST_SYMBOL_SHAPE + np.minimum(codes[starts], 128),
        word_shapes,
    )


def _extract_features(
    shapes: np.ndarray, length_buckets: np.ndarray, line_ids: np.ndarray
) -> np.ndarray:
    """Return the feature index for each template and token. Lines are padded with shape 0."""
    positions = np.arange(len(line_ids)) + _CONTEXT_RADIUS * line_ids
    padded = np.zeros((2, positions.max(initial=0) + 2 * _CONTEXT_RADIUS + 1), np.intp)
    padded[0, positions + _CONTEXT_RADIUS], padded[1, positions + _CONTEXT_RADIUS] = (
        shapes,
        shapes * _NUM_LENGTH_BUCKETS + length_buckets,
    )
    features = np.empty((len(_FEATURE_TEMPLATES), len(line_ids)), np.intp)
    base_index = 0
    for row, (offset, use_length) in zip(features, _FEATURE_TEMPLATES):
        np.add(
            padded[int(use_length), _CONTEXT_RADIUS + offset :].take(positions),
            base_index,
            out=row,
        )
        base_index += _NUM_SHAPES * (_NUM_LENGTH_BUCKETS if use_length else 1)
    return features
