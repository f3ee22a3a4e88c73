"""Markov chains represented as edge-list DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    sequence,
)

from tabulith.operators.joins import join_group_summary
from tabulith.sources.workspace import checkpoint, stage

_STEPS_PER_CHECKPOINT = 12


def transition_probabilities(transitions: DataFrame) -> DataFrame:
    """Estimate a chain from observed ``(src, dst)`` transitions, returning ``(src, dst, transitions, probability)``."""
    edge_counts = transitions.groupBy("src", "dst").agg(count("*").alias("transitions"))
    src_totals = edge_counts.groupBy("src").agg(F.sum("transitions").alias("leaving"))
    probability = col("transitions") / col("leaving")
    return (
        join_group_summary(edge_counts, src_totals, ["src"])
        .withColumn("probability", probability)
        .drop("leaving")
    )


def propagate(chain: DataFrame, initial_shares: DataFrame, steps: int) -> DataFrame:
    """Compute the expected state distribution at steps 1 to ``steps``, returning ``(cohort, step, state, share)``.

    ``chain`` has ``(src, dst, probability)`` and ``initial_shares`` has ``(cohort, state, share)``. States
    with no outgoing transitions are absorbing. Every state in either input is reported for every
    cohort and step, including those with a zero share.
    """
    chain = checkpoint(chain.select("src", "dst", "probability"))
    initial_shares = checkpoint(
        initial_shares.select("cohort", lit(0).alias("step"), "state", "share")
    )
    states = (
        chain.select(explode(array("src", "dst")).alias("src"))
        .union(initial_shares.select("state"))
        .distinct()
    )
    edges = stage(
        states.join(chain, "src", "left").select(
            col("src").alias("state"),
            coalesce("dst", "src").alias("dst"),
            coalesce("probability", lit(1.0)).alias("probability"),
        )
    )

    # Unioning the initial distribution back in before each transition keeps all steps in one DataFrame,
    # so the query plan grows by only one join per step.
    shares = initial_shares.limit(0)
    for step in range(1, steps + 1):
        shares = (
            shares.unionByName(initial_shares)
            .join(edges, "state")
            .groupBy(
                "cohort", (col("step") + 1).alias("step"), col("dst").alias("state")
            )
            .agg(F.sum(col("share") * col("probability")).alias("share"))
        )
        if step % _STEPS_PER_CHECKPOINT == 0:
            shares = checkpoint(shares)

    grid = (
        join_group_summary(
            edges.select("state").distinct(),
            initial_shares.agg(collect_set("cohort").alias("cohorts")),
        )
        .select("state", explode("cohorts").alias("cohort"))
        .withColumn("step", explode(sequence(lit(1), lit(steps))))
    )
    return grid.join(shares, ["cohort", "step", "state"], "left").fillna({"share": 0.0})
