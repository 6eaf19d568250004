"""Jobs that use the feeds to reconstruct the history overwritten in the current-state tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    create_map,
    explode,
    inline,
    lit,
    map_zip_with,
    max_by,
    struct,
    when,
)

from tidemark.entities import (
    OWNED_ENTITIES,
    RECORD_COLUMNS,
    RECORD_KEY,
    USER_COLUMNS,
    USERS,
)
from tidemark.folders import resolve_output_folder
from tidemark.functions import json_values as J
from tidemark.functions.times import utc_literal
from tidemark.operators.merge import (
    get_latest_by_key,
    split_by_keys,
    union_by_name,
    upsert,
)
from tidemark.operators.projection import drop_null_keys, project
from tidemark.operators.sequences import (
    Sequences,
    lead_columns,
    max_before,
    lag_columns,
    sum_before,
)
from tidemark.operators.staging import (
    collect_control_rows,
    create_control_table,
    is_broadcastable,
    short_lived_staging,
    stage_if_large,
)
from tidemark.sinks.tables import publish
from tidemark.sources.inputs import Inputs

SNAPSHOT_MOMENT = datetime(2024, 3, 8, 12)


def build_record_sequences(inputs: Inputs, columns: Sequence[str]) -> Sequences:
    """Build a sequence per contact and deal: any stored row, then feed rows in arrival order.

    Rows have the key, ``arrival_no`` (null for the stored row), ``seen_at`` and ``columns``.
    Keys without feed rows may be omitted as an optimisation.
    """
    return _build_sequences_with_remainder(inputs, columns)[0]


def _build_sequences_with_remainder(
    inputs: Inputs, columns: Sequence[str]
) -> tuple[Sequences, DataFrame]:
    """Return the result of :func:`build_record_sequences` and the stored rows it omits."""
    typed_cols = ["record_id", *(name for name in columns if name in RECORD_COLUMNS)]
    feed = stage_if_large(
        drop_null_keys(inputs.feed(OWNED_ENTITIES, typed_cols)).select(
            *RECORD_KEY, col("fetched_at").alias("seen_at"), *columns, "arrival_no"
        )
    )
    stored = inputs.stored(OWNED_ENTITIES).select(
        *RECORD_KEY, col("last_synced_at_utc").alias("seen_at"), *columns
    )
    remainder = stored.limit(0)
    if not is_broadcastable(stored):
        matched, remainder = split_by_keys(stored, feed.select(*RECORD_KEY))
        stored = stage_if_large(matched)
    return (
        Sequences.of(union_by_name([stored, feed]), RECORD_KEY, col("arrival_no")),
        remainder,
    )


@short_lived_staging()
def record_history(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of contacts and deals, with each version's validity period.

    A feed row starts a new version only if its payload differs from the previous row's.
    """
    version_cols = ["owner_id", "modified_time_utc", "payload_json"]
    previous = col("before")
    # Two feed payloads with different modified times must differ, so skip parsing them again.
    modified_time_changed = previous["arrival_no"].isNotNull() & ~previous[
        "modified_time_utc"
    ].eqNullSafe(col("modified_time_utc"))
    sequences, remainder = _build_sequences_with_remainder(
        Inputs(spark, data_dir), version_cols
    )
    versions = (
        sequences.look(
            before=lag_columns("arrival_no", "modified_time_utc", "payload_json")
        )
        .where(
            modified_time_changed
            | ~J.equal_payloads(col("payload_json"), previous["payload_json"])
        )
        .look(earlier_versions=sum_before(lit(1)), successor=lead_columns("seen_at"))
    )
    history = union_by_name(
        [versions.rows, remainder.withColumn("earlier_versions", lit(0))]
    ).select(
        *RECORD_KEY,
        (col("earlier_versions") + 1).alias("version_no"),
        "arrival_no",
        *version_cols,
        col("seen_at").alias("valid_from_utc"),
        col("successor.seen_at").alias("valid_to_utc"),
        col("successor").isNull().alias("is_current"),
    )
    return publish(history, resolve_output_folder(spark, out_dir) / "record_history")


def snapshot_as_of(
    spark: SparkSession, data_dir: str, *, moment: datetime = SNAPSHOT_MOMENT
) -> DataFrame:
    """Build a point-in-time snapshot of contacts and deals from the rows fetched by ``moment``."""
    inputs = Inputs(spark, data_dir)
    columns = ["entity_name", *RECORD_COLUMNS, "payload_json"]
    is_within_cutoff = col("fetched_at") <= utc_literal(moment)
    payloads = inputs.feed_payloads(OWNED_ENTITIES).where(is_within_cutoff)
    updates = drop_null_keys(project(payloads, OWNED_ENTITIES)).select(
        *columns, "arrival_no"
    )
    stored = inputs.stored(OWNED_ENTITIES).select(
        *columns, lit(None).cast("long").alias("arrival_no")
    )
    return upsert(
        stored,
        stage_if_large(get_latest_by_key(updates, RECORD_KEY, "arrival_no")),
        RECORD_KEY,
    )


def field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every top-level payload field that a feed row added, removed or changed."""
    payload = col("payload_json")
    previous_payload = col("before.payload_json")
    changed_rows = (
        build_record_sequences(Inputs(spark, data_dir), ["payload_json"])
        .look(before=lag_columns("payload_json"))
        .rows.where(payload != previous_payload)
    )
    value_pairs = map_zip_with(
        J.parse_top_level_fields(previous_payload),
        J.parse_top_level_fields(payload),
        lambda _, old, new: struct(old.alias("old"), new.alias("new")),
    )
    old = col("values.old")
    new = col("values.new")
    change_kind = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        changed_rows.select(
            *RECORD_KEY,
            "arrival_no",
            explode(value_pairs).alias("field_name", "values"),
        )
        .where(~J.equal_values(old, new).eqNullSafe(True))
        .select(
            "entity_name",
            "arrival_no",
            "field_name",
            "record_id",
            change_kind.alias("change_kind"),
            J.text(old).alias("old_text"),
            J.text(new).alias("new_text"),
        )
    )


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed rows older than a version already seen, flagging those not since overwritten."""
    modified = col("modified_time_utc")
    sequences = build_record_sequences(
        Inputs(spark, data_dir), ["modified_time_utc"]
    ).look(newest_before_utc=max_before(modified), successor=lead_columns("arrival_no"))
    return sequences.rows.where(modified < col("newest_before_utc")).select(
        "entity_name",
        "arrival_no",
        "record_id",
        modified,
        "newest_before_utc",
        col("successor").isNull().alias("is_final"),
    )


def user_roster_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff consecutive user snapshots to find added, removed and updated users.

    Each row is exploded into two comparisons: as the new side for its own run, and as the old side
    for the next run. The stored users are the old side of the first comparison.
    """
    inputs = Inputs(spark, data_dir)
    profile_cols = USER_COLUMNS[1:]
    user_feed = drop_null_keys(inputs.feed([USERS])).select(
        "run_id", "arrival_no", *USER_COLUMNS
    )
    user_feed = stage_if_large(user_feed)
    run_ids = sorted(
        row.run_id
        for row in collect_control_rows(user_feed.select("run_id").distinct())
    )
    run_pairs = create_control_table(
        spark, pairwise([None, *run_ids, None]), "run long, next_run long"
    )

    snapshots = union_by_name(
        [user_feed, inputs.table(USERS.table).select(*USER_COLUMNS)]
    ).join(broadcast(run_pairs), col("run_id").eqNullSafe(col("run")))
    run_by_side = create_map(lit("new"), col("run"), lit("old"), col("next_run"))

    def get_latest_profile(side: str) -> Column:
        sort_key = when(col("side") == side, struct("arrival_no"))
        return max_by(struct(*profile_cols), sort_key).alias(side)

    profile_pairs = (
        snapshots.select(
            *USER_COLUMNS, "arrival_no", explode(run_by_side).alias("side", "run_id")
        )
        .where(col("run_id").isNotNull())
        .groupBy("run_id", "record_id")
        .agg(get_latest_profile("old"), get_latest_profile("new"))
    )

    old = col("old")
    new = col("new")
    null_str = lit(None).cast("string")

    def build_change(
        condition: Column,
        kind: str,
        old_value: Column = null_str,
        new_value: Column = null_str,
    ) -> Column:
        return struct(
            condition.alias("happened"),
            lit(kind).alias("change_kind"),
            old_value.alias("old_value"),
            new_value.alias("new_value"),
        )

    is_in_both = old.isNotNull() & new.isNotNull()
    changes = array(
        build_change(old.isNull(), "joined"),
        build_change(new.isNull(), "left"),
        *(
            build_change(is_in_both & ~old[c].eqNullSafe(new[c]), c, old[c], new[c])
            for c in profile_cols
        ),
    )
    candidate_changes = profile_pairs.select("run_id", "record_id", inline(changes))
    return candidate_changes.where("happened").drop("happened")
