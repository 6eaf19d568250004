"""Trie-based byte-level BPE encoding, and decoding.

Every prefix of a BPE encoding is itself the encoding of its bytes. A word's encoding is therefore
determined by the *last token* of each of its prefixes: the unique token that ends at that position
and would not merge with the preceding token. Each task inserts its distinct uncached words into a
trie and traverses it depth first, computing the last token once per node regardless of how many
words share the node. No shuffle is required.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers.pre_tokenizers import ByteLevel

from tidemark.llm.texts import lengths_to_offsets, concat_ranges, utf8_bytes
from tidemark.llm.workers import prepare_workers, text_udf

# Pre-tokenization regex that byte-level tokenizers use to split text into words.
PRETOKENIZE_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Recently added characters, which regex engines classify differently depending on Unicode version.
_UNKNOWN_CHAR_PATTERN = r"[^\pL\pM\pN\pP\pS\pZ\pC]"

_TRIE_BYTES = 1 << 20
_REMEMBERED_PIECES = 200_000
_REMEMBERED_STEPS = 1_500_000
_START = -1
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


def _build_byte_decoder() -> dict[str, int]:
    """Map vocabulary characters to bytes. Non-printable bytes use code points above U+00FF."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {
        chr(256 + i): b for i, b in enumerate(non_printable)
    }


@dataclass
class Vocabulary:
    """The tokens and merges of a byte-level BPE tokenizer.

    ``origins`` maps each token to the ``(rank, left, right)`` of the merge that produces it.
    """

    spellings: dict[int, bytes]
    added: dict[str, int]
    ranks: dict[tuple[int, int], int] = field(default_factory=dict)
    origins: dict[int, tuple[int, int, int]] = field(default_factory=dict)

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a local ``tokenizer.json``, ignoring its truncation and padding settings."""
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        _require_plain_byte_level(config)
        byte_decoder = _build_byte_decoder()
        ids = config["model"]["vocab"]
        added = {token["content"]: token["id"] for token in config["added_tokens"]}
        token_bytes = {
            token: (
                text.encode()
                if text in added
                else bytes(map(byte_decoder.__getitem__, text))
            )
            for text, token in (ids | added).items()
        }
        vocabulary = cls(token_bytes, added)
        vocabulary.origins = {
            ids[character]: (-1, -1, -1) for character in byte_decoder
        }
        known_tokens = set(byte_decoder)
        for rank, merge in enumerate(config["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if left not in known_tokens or right not in known_tokens:
                raise ValueError(
                    f"Merge {rank} uses a token that no earlier merge makes"
                )
            known_tokens.add(left + right)
            vocabulary._add_merge(rank, ids[left], ids[right], ids[left + right])
        return vocabulary

    def _add_merge(self, rank: int, left: int, right: int, merged: int) -> None:
        """Register a merge, unless earlier merges make it unreachable."""
        if (
            left in self.origins
            and right in self.origins
            and self.stay_apart(left, right)
        ):
            self.ranks[left, right] = rank
            self.origins[merged] = (rank, left, right)

    def stay_apart(self, left: int, right: int) -> bool:
        """Return whether the concatenated bytes of two tokens encode to those same two tokens.

        Undoes their merges in reverse rank order, checking at each step that the pair at the
        boundary has no higher-priority merge. Merges of equal rank apply from left to right.
        """
        rank_limit = math.inf
        while self.ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_tail = self.origins[left]
            right_rank, right_head, _ = self.origins[right]
            if left_rank > right_rank:
                left, rank_limit = left_tail, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_head, right_rank + 1
            else:
                return True
        return False


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token.get(option)
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(
            "Only byte-level BPE without normalisation or affixes is supported"
        )


class _MemoTable(dict):
    """A dict that computes and caches missing values on lookup."""

    __slots__ = ("compute",)

    def __init__(self, compute: Callable) -> None:
        self.compute = compute

    def __missing__(self, key):
        value = self[key] = self.compute(key)
        return value


@dataclass(frozen=True)
class Trie:
    """A trie of distinct words, stored in depth-first order.

    Words are inserted in sorted order. ``forks`` holds the length of each word's common prefix with
    the previous word, and ``branches`` holds the remaining suffix, which adds one node per byte.
    """

    words: pa.Array
    forks: list[int]
    branches: list[bytes]

    @classmethod
    def of(cls, words: pa.Array) -> Trie:
        """Build a trie from non-empty words."""
        words = words.unique().sort()
        data, offsets = utf8_bytes(words)
        lengths = np.diff(offsets)
        depths = concat_ranges(np.zeros_like(lengths), lengths)
        prev_lengths = np.repeat(np.append(0, lengths)[:-1], lengths)
        differs = (depths >= prev_lengths) | (
            data != data[np.arange(len(data)) - prev_lengths]
        )
        forks = np.minimum.reduceat(
            np.where(differs, depths, len(data)), offsets[:-1]
        ).tolist()
        word_bytes = words.cast(pa.binary()).to_pylist()
        return cls(
            words, forks, [word[depth:] for word, depth in zip(word_bytes, forks)]
        )


class TrieEncoder:
    """A BPE encoder whose caches are bounded, persist across calls and never affect results."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        longest_first = sorted(vocabulary.added, key=len, reverse=True)
        self._added = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._pieces = pa.array([], pa.string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)
        self._steps_worked_out = 0

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if self._steps_worked_out > _REMEMBERED_STEPS:
            del self._first_steps, self._may_follow
            self._steps_worked_out = 0
        pieces = self._cut(texts)
        encoded = pa.concat_arrays([pieces.values, self._pieces]).dictionary_encode()
        batch_codes, cached_codes = np.split(
            encoded.indices.to_numpy(), [len(pieces.values)]
        )
        indices = np.full(len(encoded.dictionary), -1)
        indices[cached_codes] = np.arange(len(cached_codes))
        misses = np.flatnonzero(indices < 0)
        indices[misses] = len(cached_codes) + np.arange(len(misses))
        ids = pa.concat_arrays(
            [self._ids, self._encode_pieces(encoded.dictionary.take(misses))]
        )
        ids = ids.take(indices)
        self._pieces, self._ids = (
            encoded.dictionary[:_REMEMBERED_PIECES],
            ids[:_REMEMBERED_PIECES],
        )
        return _concat_lists(ids.take(batch_codes), pieces.offsets)

    def split(self, texts: pa.Array) -> list[list[str]]:
        """Pre-tokenize each text into words and added tokens."""
        slow = pc.or_(
            pc.match_substring_regex(texts, _UNKNOWN_CHAR_PATTERN),
            self._has_added(texts),
        )
        return [
            (
                self._split_carefully(text)
                if use_slow_path
                else PRETOKENIZE_PATTERN.findall(text)
            )
            for text, use_slow_path in zip(texts.to_pylist(), slow.to_pylist())
        ]

    def _split_carefully(self, text: str) -> list[str]:
        """Split on added tokens, then pre-tokenize using the Unicode tables of ``tokenizers``."""
        splitter = ByteLevel(add_prefix_space=False)
        words = []
        for part in self._added.split(text):
            if part in self._vocabulary.added:
                words.append(part)
            else:
                words += (
                    part[start:end]
                    for _, (start, end) in splitter.pre_tokenize_str(part)
                )
        return words

    def _has_added(self, texts: pa.Array) -> np.ndarray:
        mask = np.zeros(len(texts), bool)
        for token in self._vocabulary.added:
            mask |= np.asarray(pc.match_substring(texts, token))
        return mask

    def _cut(self, texts: pa.Array) -> pa.ListArray:
        """Split texts where two ASCII bytes guarantee a word boundary, so most pieces repeat."""
        data, offsets = utf8_bytes(texts)
        is_letter = (data | 0x20) - ord("a") < 26
        is_visible = data - ord("!") < 94
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
        is_boundary[:-2] |= (data[:-1] == ord(" ")) & is_visible[1:]
        is_boundary[:-1] &= np.repeat(~self._has_added(texts), np.diff(offsets))
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary).astype(np.int32)
        pieces = pa.StringArray.from_buffers(
            len(starts) - 1, *map(pa.py_buffer, (starts, data))
        )
        return pa.ListArray.from_arrays(np.searchsorted(starts, offsets), pieces)

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        words = pa.array(self.split(pieces), pa.list_(pa.string()))
        added_tokens = pa.array(self._vocabulary.added, pa.string())
        added_ids = pa.array(
            [[token] for token in self._vocabulary.added.values()], _TOKEN_IDS_TYPE
        )
        trie = Trie.of(
            words.values.filter(pc.invert(pc.is_in(words.values, added_tokens)))
        )
        indices = pc.index_in(
            words.values, pa.concat_arrays([trie.words, added_tokens])
        )
        return _concat_lists(
            pa.concat_arrays([self._walk(trie), added_ids]).take(indices), words.offsets
        )

    def _walk(self, trie: Trie) -> pa.ListArray:
        """Traverse the trie and return the token ids of each word.

        For each depth on the current path, ``last_tokens`` holds the last token of that prefix and
        ``states`` its automaton state, which maps a byte to the next state and tokens ending there.
        """
        height = (
            1 + max(trie.forks, default=0) + max(map(len, trie.branches), default=0)
        )
        last_tokens = [_START] * height
        states = [self._first_steps] * height
        sizes, reversed_ids, ends = self._sizes, [], []
        for depth, branch in zip(trie.forks, trie.branches):
            state = states[depth]
            for byte in branch:
                depth += 1
                state, candidates = state[byte]
                for token, size, may_follow in candidates:
                    if may_follow[last_tokens[depth - size]]:
                        break
                last_tokens[depth], states[depth] = token, state
            while depth:
                reversed_ids.append(token := last_tokens[depth])
                depth -= sizes[token]
            ends.append(len(reversed_ids))
        offsets = len(reversed_ids) - np.array([0, *ends])[::-1]
        return pa.ListArray.from_arrays(
            offsets, np.array(reversed_ids, np.int32)[::-1]
        )[::-1]

    @cached_property
    def _sizes(self) -> list[int]:
        token_bytes = self._vocabulary.spellings
        return [
            len(token_bytes.get(token, b"")) for token in range(max(token_bytes) + 1)
        ]

    @cached_property
    def _may_follow(self) -> _MemoTable:
        """Memoized ``[token][prev_token]`` lookup of whether the pair is a valid encoding."""

        def is_valid_pair(token: int, prev_token: int) -> bool:
            self._steps_worked_out += 1
            return prev_token == _START or self._vocabulary.stay_apart(
                prev_token, token
            )

        return _MemoTable(lambda token: _MemoTable(partial(is_valid_pair, token)))

    @cached_property
    def _first_steps(self) -> _MemoTable:
        """The root of an automaton whose state is the longest suffix that is a token prefix."""
        tokens = {
            self._vocabulary.spellings[token]: token
            for token in self._vocabulary.origins
        }
        prefixes = {text[: i + 1] for text in tokens for i in range(len(text))}

        def advance(suffix: bytes, byte: int) -> tuple:
            self._steps_worked_out += 1
            suffix += bytes([byte])
            while suffix not in prefixes:
                suffix = suffix[1:]
            return states[suffix]

        def build_state(suffix: bytes) -> tuple:
            matches = [
                tokens[suffix[i:]] for i in range(len(suffix)) if suffix[i:] in tokens
            ]
            candidates = tuple(
                (t, self._sizes[t], self._may_follow[t]) for t in matches
            )
            return _MemoTable(partial(advance, suffix)), candidates

        states = _MemoTable(build_state)
        return states[b""][0]


def _concat_lists(lists: pa.ListArray, offsets: pa.Array) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``token_ids`` by encoding ``text``, preserving all rows and columns.

    Added tokens found in the text map to their ids, but none are inserted automatically. Null and
    empty texts yield no tokens. Texts and words are encoded in linear time, without truncation.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(TrieEncoder(vocabulary))
    encode_udf = text_udf(
        docs.sparkSession,
        lambda texts: encoder.value.encode(texts),
        "array<int>",
        _TRIE_BYTES,
    )
    # Mark as nondeterministic so Spark does not re-encode for each Python UDF that reads the ids.
    return docs.withColumn("token_ids", encode_udf.asNondeterministic()("text"))


def decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``decoded`` by decoding ``token_ids``, preserving all rows and columns.

    Null and unknown ids are skipped, a null list is treated as empty, and invalid UTF-8 is replaced
    with U+FFFD.
    """
    prepare_workers(docs.sparkSession)
    unk_id = max(vocabulary.spellings) + 1
    token_bytes = pa.array(
        [vocabulary.spellings.get(token, b"") for token in range(unk_id + 1)]
    )
    token_bytes_bc = docs.sparkSession.sparkContext.broadcast(token_bytes)

    @arrow_udf("string")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(unk_id).to_numpy()
        pieces = token_bytes_bc.value.take(
            np.where((ids < 0) | (ids > unk_id), unk_id, ids)
        )
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, pieces), b"")
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    return docs.withColumn("decoded", decode_udf("token_ids"))
