"""Benchmark contamination detection using a prefix-filtered set containment join.

A *window* is a sequence of consecutive words from a benchmark item, represented as a set of
shingles and their offsets. A document contains a window only if it contains all of those shingles.
With shingles ordered by ascending corpus frequency, the required prefix of a window is just its
rarest shingle, which is used as the join key. Length and positional filters then prune candidates
where the window cannot fit, and the remaining candidates are verified by exact comparison.

The corpus is scanned twice and never shuffled. The benchmark can be of any size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from tidemark.functions.json_values import bind
from tidemark.functions.names import unique_column_name
from tidemark.llm.corpus import document_key
from tidemark.llm.texts import (
    ASCII_PUNCTUATION_TABLE,
    TokenizedTexts,
    build_list_array,
    build_struct_array,
)
from tidemark.llm.workers import iter_chunks, prepare_workers, text_udf
from tidemark.operators.merge import union_by_name
from tidemark.operators.skew import skew_join
from tidemark.operators.staging import stage

WINDOW_WORDS = 10
SHINGLE_WORDS = 4
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_FILTER_BITS_PER_SHINGLE = 256
_MAX_FILTER_BITS = 1 << 28

_PROBE_SCHEMA = """struct<n_words: bigint, probes: array<struct<
    shingle: bigint, position: bigint, context_start: bigint, context: string>>>"""


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Report the overlap of each row of ``docs`` (doc_id, text) with ``benchmark`` (item_id, text).

    Words are sequences of digits, letters and non-ASCII characters, with A-Z lowercased. Each item
    is split into sliding windows of ``window_words`` words; a shorter item is a single window. A
    document word is *matched* if it falls within an occurrence of a window.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (the matched word count), ``spans`` (zero-based,
    end-exclusive ranges of matched words) and the sorted ``item_ids``. Null and empty texts have no
    words, and long texts are not truncated. Rows with a null or duplicate id are each evaluated on
    their own text. An item with a null id still matches words but is omitted from ``item_ids``. An
    empty benchmark matches nothing. Other columns are ignored.
    """
    doc_probes, matches = _find_matches(docs, benchmark, window_words)
    spans = coalesce("spans", array())
    n_hit = aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return skew_join(doc_probes.select("key", "n_words"), matches, "key").select(
        "key.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        spans.alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows in which :func:`find_contamination` finds a match, preserving all columns."""
    _, matches = _find_matches(docs, benchmark, window_words)
    key_col = unique_column_name("key", docs)
    contaminated = matches.select(col("key").alias(key_col))
    return skew_join(
        docs.withColumn(key_col, document_key()), contaminated, key_col, "left_anti"
    ).drop(key_col)


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> tuple[DataFrame, ...]:
    """Return the probes of all documents, and the spans and item ids of contaminated documents."""
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    shingle_words = min(SHINGLE_WORDS, window_words)
    windows = stage(_build_windows(benchmark, window_words))
    shingles = stage(_window_shingles(windows, shingle_words))
    lengths = shingles.select(least("length", lit(shingle_words))).distinct().collect()
    # Maximum number of words a window can extend beyond a shingle, keyed by shingle length.
    context_words = {
        n: window_words - n if n == shingle_words else 0 for (n,) in lengths
    }

    prefixes = stage(
        _select_rarest_shingles(
            shingles, stage(_count_corpus_shingles(docs, shingles, list(context_words)))
        )
    )
    doc_probes = stage(
        _extract_probes(docs, prefixes, context_words or {shingle_words: 0})
    )
    return doc_probes, stage(
        _aggregate_matches(stage(_find_occurrences(doc_probes, prefixes)), windows)
    )


def _runs(words: Column, length: int) -> Column:
    """Return all space-joined n-grams of ``length`` words. Shorter input yields a single n-gram."""
    starts = sequence(lit(1), greatest(size(words) - length + 1, lit(1)))
    return transform(
        starts, lambda start: array_join(F.slice(words, start, length), " ")
    )


def _build_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    lowercased = translate("text", ascii_uppercase, ascii_lowercase)
    items = benchmark.withColumn(
        "words", regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)
    )
    windows = items.select(
        "item_id", explode(_runs(items.words, window_words)).alias("window")
    )
    return windows.where(col("window") != "").distinct()


def _window_shingles(windows: DataFrame, shingle_words: int) -> DataFrame:
    tokenized = (
        windows.select("window").distinct().withColumn("words", split("window", " "))
    )
    hashes = transform(
        _runs(tokenized.words, shingle_words), lambda ngram: xxhash64(ngram)
    )
    return tokenized.select(
        "window",
        size("words").alias("length"),
        posexplode(hashes).alias("offset", "shingle"),
    )


@dataclass(frozen=True)
class _BloomFilter:
    """A Bloom filter over shingle hashes, capped at 32 MB.

    Prunes nearly all corpus shingles before the join. False positives never affect the result.
    """

    bits: np.ndarray

    @classmethod
    def of(cls, shingles: DataFrame) -> _BloomFilter:
        target_bits = max(shingles.count(), 1) * _FILTER_BITS_PER_SHINGLE
        num_bits = min(1 << target_bits.bit_length(), _MAX_FILTER_BITS)
        hash_halves = explode(
            array("shingle", shiftrightunsigned("shingle", 32))
        ).alias("half")
        bit_indices = shingles.select(hash_halves).select(
            col("half").bitwiseAND(num_bits - 1).alias("place")
        )
        by_block = bit_indices.groupBy(shiftright("place", 6))
        block_masks = by_block.agg(
            expr("bit_or(shiftleft(1L, int(place % 64)))")
        ).toArrow()
        bits = np.zeros(num_bits // 64, np.int64)
        bits[block_masks[0].to_numpy()] = block_masks[1].to_numpy()
        return cls(bits.view(np.uint64))

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        bit_indices = np.stack([hashes, hashes >> 32]) & (64 * len(self.bits) - 1)
        return (self.bits[bit_indices >> 6] >> (bit_indices & 63) & 1).all(axis=0)


def _count_corpus_shingles(
    docs: DataFrame, shingles: DataFrame, lengths: Sequence[int]
) -> DataFrame:
    """Count the occurrences of each benchmark shingle across the corpus."""
    prepare_workers(docs.sparkSession)
    bloom_bc = docs.sparkSession.sparkContext.broadcast(_BloomFilter.of(shingles))

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (
            chunk for batch in batches for chunk in iter_chunks(batch["text"])
        ):
            words = TokenizedTexts.split(texts, ASCII_PUNCTUATION_TABLE)
            for length in lengths:
                *_, hashes = words.shingles(length)
                unique_hashes, counts = np.unique(
                    hashes[bloom_bc.value.passes(hashes)], return_counts=True
                )
                yield pa.record_batch(
                    {"shingle": unique_hashes.view(np.int64), "uses": counts}
                )

    partial_counts = docs.select("text").mapInArrow(
        count_shingles, "shingle bigint, uses bigint"
    )
    return partial_counts.groupBy("shingle").agg(F.sum("uses").alias("uses"))


def _select_rarest_shingles(shingles: DataFrame, counts: DataFrame) -> DataFrame:
    """Select the shingle with the lowest corpus frequency for each window."""
    sort_key = struct(coalesce("uses", lit(0)).alias("uses"), "shingle", "offset")
    by_window = skew_join(shingles, counts, "shingle").groupBy("window", "length")
    rarest = by_window.agg(F.min(sort_key).alias("rarest"))
    return rarest.select("window", "length", "rarest.shingle", "rarest.offset")


def _extract_probes(
    docs: DataFrame, prefixes: DataFrame, context_words: dict[int, int]
) -> DataFrame:
    """Extract each document's shingles that may match a prefix, with their surrounding context."""
    bloom_bc = docs.sparkSession.sparkContext.broadcast(_BloomFilter.of(prefixes))

    def build_probes_for_length(
        words: TokenizedTexts, length: int
    ) -> tuple[np.ndarray, pa.Array]:
        doc_indices, start, hashes = words.shingles(length)
        is_candidate = bloom_bc.value.passes(hashes)
        doc_indices, start, doc_start = (
            doc_indices[is_candidate],
            start[is_candidate],
            words.first[doc_indices[is_candidate]],
        )
        context_start = np.maximum(start - context_words[length], doc_start)
        context_end = np.minimum(
            start + length + context_words[length], words.first[doc_indices + 1]
        )
        return doc_indices, build_struct_array(
            shingle=hashes[is_candidate].view(np.int64),
            position=start - doc_start,
            context_start=context_start - doc_start,
            context=pa.array(words.runs(context_start, context_end), pa.string()),
        )

    def build_probes(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts.split(texts, ASCII_PUNCTUATION_TABLE)
        doc_indices, probes = zip(
            *(build_probes_for_length(words, length) for length in context_words)
        )
        doc_indices = np.concatenate(doc_indices)
        probes = pa.concat_arrays(probes).take(np.argsort(doc_indices))
        return build_struct_array(
            n_words=words.counts,
            probes=build_list_array(probes, doc_indices, len(texts)),
        )

    probe_struct = text_udf(docs.sparkSession, build_probes, _PROBE_SCHEMA)("text")
    return docs.select(document_key().alias("key"), probe_struct.alias("found")).select(
        "key", "found.*"
    )


def _find_occurrences(doc_probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    probes = doc_probes.select("key", "n_words", inline("probes"))
    candidates = skew_join(probes, prefixes, "shingle", "inner")
    start = candidates.position - candidates["offset"]
    end = start + candidates.length
    in_bounds = (
        (candidates.length <= candidates.n_words)
        & (start >= 0)
        & (end <= candidates.n_words)
    )
    slice_start = (start - candidates.context_start + 1).cast("int")
    candidate_text = array_join(
        F.slice(split("context", " "), slice_start, candidates.length), " "
    )
    verified = candidates.where(when(in_bounds, candidate_text == candidates.window))
    return verified.select("key", "window", start.alias("start"), end.alias("end"))


def _aggregate_matches(occurrences: DataFrame, windows: DataFrame) -> DataFrame:
    """Aggregate window occurrences into ``spans`` and ``item_ids`` per document.

    A document may repeat a window shared by many items, so deduplicate before joining to items.
    """
    spans = occurrences.select("key", struct("start", "end").alias("span"))
    items = skew_join(
        occurrences.select("key", "window").distinct(), windows, "window", "inner"
    )
    spans_and_items = union_by_name([spans, items.select("key", "item_id")])
    return spans_and_items.groupBy("key").agg(
        _merge_spans(collect_set("span")).alias("spans"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order."""

    def positions_to_spans(positions: Column) -> Column:
        def find_boundaries(step: int) -> Column:
            return F.filter(
                positions,
                lambda pos, i: ~get(positions, i + step).eqNullSafe(pos + step),
            )

        def build_span(first: Column, last: Column) -> Column:
            return struct(first.alias("start"), (last + 1).alias("end"))

        return zip_with(find_boundaries(-1), find_boundaries(1), build_span)

    covered = flatten(transform(spans, lambda span: sequence(span.start, span.end - 1)))
    return bind(sort_array(array_distinct(covered)), positions_to_spans)
