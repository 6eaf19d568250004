"""An exact edit-distance self-join that avoids comparing all pairs.

Split a text into ``max_edits + 1`` segments. Any text within that distance contains one of the
segments unchanged, near its original position (Li et al., "Pass-Join", 2011), so segments serve as
blocking keys. Oversized blocks, such as those of a common first name, are split recursively on
the text that remains after removing the shared segment, until every block is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    greatest,
    least,
    left,
    levenshtein,
    lit,
    pmod,
    substr,
    substring,
    xxhash64,
)

from tidemark.operators.merge import union_by_name
from tidemark.operators.skew import skew_join
from tidemark.operators.staging import stage
from tidemark.session import get_shuffle_partitions

# Blocks with more texts than this are split further. Affects performance only, never the result.
LARGE_BLOCK_THRESHOLD = 100

# Records sharing a text are grouped into tiles of about this size. Any task can process a tile pair.
TILE_SIZE = 200


def find_similar_texts(
    texts: DataFrame, max_edits: int, block_threshold: int = LARGE_BLOCK_THRESHOLD
) -> DataFrame:
    """Find all pairs of distinct texts in the same ``group`` at most ``max_edits`` apart.

    ``texts`` must be unique on ``group`` and ``text``, and is read more than once. Each pair is
    returned once, as ``group``, ``text``, ``other_text`` and ``edit_distance``.
    """
    indexed = probes = texts.select(
        "group", "text", xxhash64("group").alias("block"), col("text").alias("rest")
    )
    index_positions = [(0, index, 0) for index in range(max_edits + 1)]
    matches = []
    while True:
        indexed = _cut(indexed, index_positions, max_edits)
        probes = _cut(probes, _probe_positions(max_edits), max_edits)
        splittable = indexed.where(F.length("rest") > max_edits)
        large_blocks = (
            splittable.groupBy("block").count().where(col("count") > block_threshold)
        )
        large_blocks = stage(large_blocks.select("block"))
        if large_blocks.isEmpty():
            return union_by_name(
                [*matches, _verify_candidates(indexed, probes, max_edits)]
            ).distinct()
        matches.append(
            _verify_candidates(
                skew_join(indexed, large_blocks, "block", "left_anti"),
                probes,
                max_edits,
            )
        )
        indexed = stage(skew_join(indexed, large_blocks, "block", "left_semi"))
        probes = stage(skew_join(probes, large_blocks, "block", "left_semi").distinct())


def find_similar_records(records: DataFrame, max_edits: int) -> DataFrame:
    """Find all record pairs in the same ``group`` whose ``text`` is equal or within ``max_edits``.

    ``records`` must be unique on ``record_id``, ``group`` and ``text``. Each pair is returned once
    per group, as ``left_id``, ``right_id``, ``group`` and ``edit_distance``. The search runs over
    distinct texts. Records are then paired tile by tile, spreading frequent texts across all tasks.
    """
    text_keys = ["group", "text"]
    num_partitions = get_shuffle_partitions(records.sparkSession)
    records = stage(records)
    texts = stage(records.groupBy(*text_keys).count())
    exact_matches = texts.where(col("count") > 1).select(
        *text_keys, col("text").alias("other_text"), lit(0).alias("edit_distance")
    )
    matches = (
        stage(union_by_name([find_similar_texts(texts, max_edits), exact_matches]))
        if max_edits
        else exact_matches
    )

    tile = pmod(xxhash64("record_id"), ceil(col("count") / TILE_SIZE))
    tiles = stage(
        skew_join(records, texts.where(col("count") > TILE_SIZE), text_keys)
        .groupBy(*text_keys, coalesce(tile, lit(0)).alias("tile"))
        .agg(collect_list("record_id").alias("ids"))
    )
    left_tiles = stage(skew_join(tiles, matches, text_keys, "inner"))
    right_tiles = tiles.toDF("group", "other_text", "other_tile", "other_ids")
    texts_differ = col("edit_distance") > 0
    ids = (col("id"), col("other_id"))
    return (
        skew_join(left_tiles, right_tiles, ["group", "other_text"], "inner")
        .where(texts_differ | (col("tile") <= col("other_tile")))
        .repartition(num_partitions, *text_keys, "other_text", "tile", "other_tile")
        .withColumn("id", explode("ids"))
        .withColumn("other_id", explode("other_ids"))
        .where(texts_differ | (col("tile") < col("other_tile")) | (ids[0] < ids[1]))
        .select(
            least(*ids).alias("left_id"),
            greatest(*ids).alias("right_id"),
            "group",
            "edit_distance",
        )
    )


def _probe_positions(max_edits: int) -> list[tuple[int, int, int]]:
    """List the positions to probe as (length difference, segment index, shift) tuples.

    It is enough to match the first segment preceded by no more edits than segments.
    """
    return [
        (length_diff, index, shift)
        for length_diff in range(max_edits + 1)
        for index in range(max_edits + 1)
        for shift in range(-index, index + 1)
        if abs(length_diff - shift) <= max_edits - index
    ]


def _cut(
    df: DataFrame, positions: list[tuple[int, int, int]], max_edits: int
) -> DataFrame:
    """Emit a row per position, hashing its segment into ``block`` and removing it from ``rest``."""
    remainder = col("rest")
    length = F.length(remainder) - col("place")[0]
    index = col("place")[1]
    shift = col("place")[2]

    def segment_offset(segment_index: Column) -> Column:
        return floor(length * segment_index / (max_edits + 1)).cast("int") + shift

    start = segment_offset(index)
    end = segment_offset(index + 1)
    segment = substring(remainder, start + 1, end - start)
    return (
        df.withColumn("place", explode(lit([list(position) for position in positions])))
        .where((length >= 0) & (start >= 0))
        .select(
            "group",
            "text",
            xxhash64("block", length, index, segment).alias("block"),
            concat(left(remainder, start), substr(remainder, end + 1)).alias("rest"),
        )
    )


def _verify_candidates(
    indexed: DataFrame, probes: DataFrame, max_edits: int
) -> DataFrame:
    text = col("text")
    other_text = col("other_text")
    # A probe is never the shorter text. Equal-length texts match in both directions, so keep one.
    is_ordered = (F.length(text) < F.length(other_text)) | (text < other_text)
    candidates = skew_join(
        probes.select("group", "block", text.alias("other_text")),
        indexed.select("group", "block", "text"),
        ["group", "block"],
        "inner",
    )
    distance = levenshtein(text, other_text, max_edits).alias("edit_distance")
    pairs = candidates.where(is_ordered).select("group", text, other_text, distance)
    return pairs.where(col("edit_distance") > 0)
