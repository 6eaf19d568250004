"""Resolve parent-child hierarchies by pointer jumping, in O(log depth) iterations.

Each node holds a pointer to an ancestor. Every iteration replaces it with that ancestor's pointer,
doubling the distance covered. There is always one row per node and ancestor lists are never
materialised, so a deep hierarchy takes no more space than a flat one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    least,
    lit,
    struct,
    when,
)

from tidemark.operators.merge import union_by_name
from tidemark.operators.skew import skew_join
from tidemark.operators.staging import stage


@dataclass(frozen=True)
class Hierarchy:
    """Ancestor pointers after each pointer-jumping iteration.

    At level k, an unresolved (``climbing``) node's ``up`` is its ancestor exactly 2^k steps away,
    and ``lowest`` is the minimum id on that path. A resolved node points to its root, ``steps``
    away. Nodes still unresolved at the last level have no root: they point into a cycle.
    """

    _levels: list[DataFrame]

    @classmethod
    def of(cls, edges: DataFrame) -> Hierarchy:
        """Build from ``node`` and ``parent`` rows. Each parent must be null or an existing node."""
        has_parent = col("parent").isNotNull()
        initial_level = edges.select(
            "node",
            coalesce("parent", "node").alias("up"),
            has_parent.cast("long").alias("steps"),
            has_parent.alias("climbing"),
            col("node").alias("lowest"),
            lit(True).alias("lowered"),
        )
        levels = [stage(initial_level)]
        previous_counts = None
        while True:
            levels.append(stage(_double_pointers(levels[-1])))
            stats = _convergence_stats(levels[-1])
            if not stats.climbers or (
                not stats.lowered and previous_counts == (stats.climbers, stats.targets)
            ):
                return cls(levels)
            previous_counts = (stats.climbers, stats.targets)

    def tops(self) -> DataFrame:
        """Return each ``node`` with its root (``top``) and ``depth``; both null without a root."""
        is_resolved = ~col("climbing")
        return self._levels[-1].select(
            "node",
            when(is_resolved, col("up")).alias("top"),
            when(is_resolved, col("steps")).cast("int").alias("depth"),
        )

    def loops(self) -> DataFrame:
        """Return the nodes that lie on a cycle, with the cycle's minimum id as ``loop``."""
        unresolved = self._levels[-1].where("climbing")
        cycle_nodes = unresolved.join(
            unresolved.select(col("up").alias("node")).distinct(), "node"
        )
        return cycle_nodes.select("node", col("lowest").alias("loop"))

    def roll_up(self, amounts: DataFrame) -> DataFrame:
        """Sum each column over every node and its descendants, counting each node once.

        ``amounts`` must have one row for every ``node``.
        """
        value_columns = [name for name in amounts.columns if name != "node"]
        sums = [F.sum(name).alias(name) for name in value_columns]

        # Before level k, each total covers the nodes fewer than 2^k steps below. Propagating it to
        # the ancestor 2^k steps above doubles the depth covered.
        totals = amounts
        for level in self._levels[:-1]:
            with_ancestors = totals.join(
                level.where("climbing").select("node", "up"), "node", "left"
            )
            target_node = explode(array_compact(array("node", "up"))).alias("node")
            totals = (
                with_ancestors.select(target_node, *value_columns)
                .groupBy("node")
                .agg(*sums)
            )

        # Propagation overcounts on a cycle, so its members get the total of all nodes reaching it.
        cycle_nodes = self.loops()
        unresolved = (
            self._levels[-1]
            .where("climbing")
            .select("node", "up")
            .join(amounts, "node")
        )
        incoming_totals = unresolved.groupBy(col("up").alias("node")).agg(*sums)
        cycle_totals = (
            incoming_totals.join(cycle_nodes, "node").groupBy("loop").agg(*sums)
        )
        cycle_node_totals = skew_join(cycle_nodes, cycle_totals, "loop").drop("loop")
        return union_by_name(
            [totals.join(cycle_nodes, "node", "left_anti"), cycle_node_totals]
        )


def _double_pointers(level: DataFrame) -> DataFrame:
    ancestors = level.select(
        col("node").alias("up"),
        struct("up", "steps", "climbing", "lowest").alias("onward"),
    )
    doubled = skew_join(level.where("climbing"), ancestors, "up", "inner").select(
        "node",
        "onward.up",
        (col("steps") + col("onward.steps")).alias("steps"),
        "onward.climbing",
        least("lowest", "onward.lowest").alias("lowest"),
        (col("onward.lowest") < col("lowest")).alias("lowered"),
    )
    return union_by_name([level.where(~col("climbing")), doubled])


def _convergence_stats(level: DataFrame) -> Row:
    """Return counts that stabilise once only cycles remain and each has been fully traversed."""
    return (
        level.where("climbing")
        .agg(
            count("*").alias("climbers"),
            count_distinct("up").alias("targets"),
            count_if("lowered").alias("lowered"),
        )
        .first()
    )
