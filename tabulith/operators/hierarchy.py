"""Traversal of parent-child hierarchies in self-referencing tables, such as employees and their managers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tabulith.operators.joins import skew_aware_join
from tabulith.sources.workspace import stage


def find_roots(edges: DataFrame) -> DataFrame:
    """Resolve each node in the ``(node, parent)`` edges to its root, returning ``(node, end, steps)``.

    Each node must have at most one parent, and neither column may contain nulls. ``end`` is the first
    ancestor with no parent, and ``steps`` is the distance to it. Both are null if the path enters a cycle.

    Uses pointer jumping: each iteration replaces a node's pointer with its current ancestor's pointer,
    doubling the distance covered, so a chain of a million edges takes twenty iterations. If an iteration
    resolves no nodes, the rest have no root, since any longer path would contain a node with a shorter one.
    Pointers quickly converge on a few ancestors, so those hot keys are salted.
    """
    initial_columns = {
        "end": col("parent"),
        "steps": lit(1).cast("bigint"),
        "found": lit(False),
    }
    paths = stage(
        edges.select(
            "node", *[value.alias(name) for name, value in initial_columns.items()]
        )
    )
    node_count = unresolved_count = paths.count()
    while unresolved_count:
        next_hops = paths.toDF("end", "next_end", "next_steps", "next_found")
        extended_paths = skew_aware_join(
            paths.where("NOT found"), next_hops, ["end"], "left", node_count
        ).select(
            "node",
            coalesce("next_end", "end").alias("end"),
            (col("steps") + coalesce("next_steps", lit(0))).alias("steps"),
            coalesce("next_found", lit(True)).alias("found"),
        )
        paths = stage(paths.where("found").union(extended_paths))
        previous_count = unresolved_count
        unresolved_count = paths.where("NOT found").count()
        if unresolved_count == previous_count:
            break
    return paths.select(
        "node",
        *[when(col("found"), col(name)).alias(name) for name in ("end", "steps")]
    )
