"""Non-negative matrix factorization of a ``(user, item, rating)`` table."""

import contextlib
import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    expr,
    floor,
    lit,
)

from tabulith.functions.draws import random_uniform
from tabulith.operators.batches import (
    apply_cogrouped,
    from_matrix,
    pinned,
    to_matrix,
    unchunk,
)
from tabulith.operators.joins import fits_broadcast, skew_aware_join
from tabulith.operators.ordering import add_global_row_number
from tabulith.session import run_concurrently
from tabulith.sources.workspace import checkpoint, stage

CELLS_PER_BLOCK = 1_000_000

_OTHER_SIDE = {"user": "item", "item": "user"}

# An ALS half-step: takes the other side's factors and returns this side's materialized
# ``(entity, cells, mean, factors)``.
_HalfStep = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Factorization:
    """ALS hyperparameters. On ratings that can be fitted exactly, regularization adds an error of about ``penalty``."""

    rank: int = 5
    iterations: int = 10
    penalty: float = 0.04
    seed: int = 10


def factorize(
    cells: DataFrame, settings: Factorization = Factorization()
) -> tuple[DataFrame, DataFrame]:
    """Factorize the observed ratings with non-negative alternating least squares (ALS).

    Returns ``(user, cells, mean, factors)`` and ``(item, cells, mean, factors)``. Each entity's normal
    equations are sums over its ratings, so Spark can partially aggregate them per partition. Even an
    item rated by every user is solved exactly, once, without collecting its ratings in a single task.

    The ratings are range-partitioned once per side; after that, only factors and partial sums are shuffled.
    A side's factors are broadcast if their total size across all half-steps is within the broadcast limit.
    Otherwise they are routed to the blocks that need them. Both strategies give the same result.
    """

    def init_factors(side: str) -> DataFrame:
        random_factors = array(
            *[
                random_uniform([side, lit(i)], settings.seed)
                for i in range(settings.rank)
            ]
        )
        return cells.select(side).distinct().withColumn("factors", random_factors)

    def can_broadcast(side: str) -> bool:
        return fits_broadcast(init_factors(side), times=2 * settings.iterations)

    is_broadcastable = dict(
        zip(
            _OTHER_SIDE,
            run_concurrently(cells.sparkSession, can_broadcast, _OTHER_SIDE),
        )
    )
    with contextlib.ExitStack() as stack:
        half_steps = {
            side: (
                _by_broadcast(cells, side, settings)
                if is_broadcastable[other_side]
                else stack.enter_context(_blocked_half_step(cells, side, settings))
            )
            for side, other_side in _OTHER_SIDE.items()
        }
        factors_by_side = {"item": init_factors("item")}
        for side, other_side in list(_OTHER_SIDE.items()) * settings.iterations:
            factors_by_side[side] = half_steps[side](
                factors_by_side[other_side].select(other_side, "factors")
            )
    return factors_by_side["user"], factors_by_side["item"]


def _by_broadcast(cells: DataFrame, side: str, settings: Factorization) -> _HalfStep:
    """Build a half-step that broadcasts the other side's factors.

    Ratings are range-partitioned by ``side``, so most entities are fully aggregated before the shuffle.
    """
    other_side = _OTHER_SIDE[side]
    ratings_df = checkpoint(
        cells.select(side, other_side, "rating").repartitionByRange(side, other_side)
    )
    gram_terms = [
        f"factors[{i}] * factors[{j}]" for i, j in zip(*np.triu_indices(settings.rank))
    ]
    terms = [f"rating * factors[{i}]" for i in range(settings.rank)] + gram_terms
    agg_exprs = _nnls_aggregates(F.count("*"), F.sum("rating"), terms, settings)
    return lambda factors: checkpoint(
        ratings_df.join(broadcast(factors), other_side).groupBy(side).agg(*agg_exprs)
    )


@contextlib.contextmanager
def _blocked_half_step(
    cells: DataFrame, side: str, settings: Factorization
) -> Iterator[_HalfStep]:
    """Yield a half-step over equal-sized rating blocks, ordered by ``side`` and pinned for the whole fit.

    Most entities fall in a single block, while a hot key spans several. A routing table maps each of the
    other side's factor vectors to the blocks that need it, so a vector is sent only once per block.
    """
    other_side = _OTHER_SIDE[side]
    n_terms = settings.rank * (settings.rank + 3) // 2
    numbered_df, count = add_global_row_number(
        cells.select(side, other_side, "rating"), [side, other_side], "position"
    )
    block_size = min(
        CELLS_PER_BLOCK, 1 + count // cells.sparkSession.sparkContext.defaultParallelism
    )
    blocked_df = numbered_df.withColumn(
        "block", floor((col("position") - 1) / block_size)
    ).drop("position")
    schema = f"{side} {dict(cells.dtypes)[side]}, cells bigint, total double, sums array<double>"
    agg_exprs = _nnls_aggregates(
        F.sum("cells"), F.sum("total"), [f"sums[{i}]" for i in range(n_terms)], settings
    )
    with pinned(blocked_df, "block") as blocks, pinned(
        blocks.select(other_side, "block").distinct(), other_side
    ) as routes:

        def half_step(factors: DataFrame) -> DataFrame:
            # Force a sort-merge join; otherwise Spark would rebroadcast the smaller table in every half-step.
            routed_factors = routes.join(factors.hint("merge"), other_side)
            partial_sums = apply_cogrouped(
                blocks, routed_factors, ["block"], _normal_equations, schema
            )
            return stage(partial_sums.groupBy(side).agg(*agg_exprs))

        yield half_step


def _normal_equations(block: pa.Table, sent: pa.Table) -> pa.Table:
    """Compute one block's partial normal-equation sums for each entity in its first column.

    ``sent`` holds the factors of the entities in the block's second column.
    """
    side, other_side = block.column_names[:2]
    entities = unchunk(block[side]).dictionary_encode()
    ratings = block["rating"].to_numpy()
    entity_idx = entities.indices.to_numpy().astype(np.intp)
    factors = to_matrix(sent["factors"]).T.take(
        pc.index_in(block[other_side], value_set=sent[other_side]).to_numpy(), axis=1
    )
    gram_terms = (
        factors[i] * factors[j] for i, j in zip(*np.triu_indices(len(factors)))
    )
    sums = np.column_stack(
        [
            np.bincount(entity_idx, term)
            for term in itertools.chain(ratings * factors, gram_terms)
        ]
    )
    columns = [
        entities.dictionary,
        np.bincount(entity_idx),
        np.bincount(entity_idx, ratings),
        from_matrix(sums),
    ]
    return pa.table(columns, [side, "cells", "total", "sums"])


def _nnls_aggregates(
    count: Column, rating_sum: Column, terms: list[str], settings: Factorization
) -> list[Column]:
    """Build aggregates for an entity's rating count (``cells``), ``mean`` rating and regularized NNLS ``factors``.

    ``terms`` are SQL expressions whose sums give the right-hand side of the normal equations, followed by
    the upper triangle of the Gram matrix.
    """
    rank = settings.rank
    triu_idx = np.triu_indices(settings.rank)

    @arrow_udf("array<double>")
    def solve(sums: pa.Array, cells: pa.Array) -> pa.Array:
        targets, gram_terms = np.hsplit(to_matrix(sums), [rank])
        grams = np.zeros((len(cells), rank, rank))
        grams[:, triu_idx[0], triu_idx[1]] = grams[:, triu_idx[1], triu_idx[0]] = (
            gram_terms
        )
        regularization = (
            settings.penalty * cells.to_numpy()[:, None, None] * np.eye(rank)
        )
        return from_matrix(solve_nnls_batch(grams + regularization, targets))

    factors = solve(array(*[expr(f"sum({term})") for term in terms]), count)
    return [
        count.alias("cells"),
        (rating_sum / count).alias("mean"),
        factors.alias("factors"),
    ]


def solve_nnls_batch(grams: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Find the x >= 0 that minimizes ``x'Gx / 2 - b'x`` for each positive definite G and its target b.

    Uses Murty's pivoting method: each iteration moves the first variable that violates the KKT conditions
    into or out of the free set. No free set is visited twice, which bounds the number of iterations.
    """
    solutions = np.zeros_like(targets)
    free_mask = np.ones(targets.shape, dtype=bool)
    pending = np.arange(len(targets))
    for _ in range(2 ** targets.shape[1]):
        gram = grams[pending]
        target = targets[pending]
        is_free = free_mask[pending]
        reduced_gram = np.where(
            is_free[:, :, None] & is_free[:, None, :], gram, np.eye(targets.shape[1])
        )
        solutions[pending] = candidates = np.linalg.solve(
            reduced_gram, (target * is_free)[..., None]
        )[..., 0]
        violations = (
            np.where(
                is_free, candidates, np.einsum("eij,ej->ei", gram, candidates) - target
            )
            < -1e-12
        )
        pending = pending[violations.any(axis=1)]
        violations = violations[violations.any(axis=1)]
        if not len(pending):
            break
        free_mask[pending, violations.argmax(axis=1)] ^= True
    return solutions.clip(0)


def solve_nnls_shared_gram(gram: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Find the x >= 0 that minimizes ``x'Gx / 2 - b'x`` for each row b of ``targets``.

    The optimum is the unconstrained solution over some subset of the factors. At low rank it is
    fastest to enumerate every subset, vectorized across all rows.
    """
    best_solutions = np.zeros_like(targets)
    best_gains = np.zeros(len(targets))
    for is_free in itertools.product((False, True), repeat=len(gram)):
        solutions = (
            targets
            @ np.linalg.pinv(gram * np.outer(is_free, is_free), 1e-12, hermitian=True)
            * is_free
        )
        gains = ((targets - solutions @ gram / 2) * solutions).sum(axis=1)
        improved = (solutions >= 0).all(axis=1) & (gains > best_gains)
        best_solutions[improved], best_gains[improved] = (
            solutions[improved],
            gains[improved],
        )
    return best_solutions


def fold_in(cells: DataFrame, items: DataFrame, rank: int) -> DataFrame:
    """Compute ``(user, factors)`` for new users by non-negative least squares, with item factors held fixed.

    A user's rating vector covers every known item, with missing ratings imputed by the item mean. This
    dense vector is never materialized: its product with the factors is a baseline shared by all users
    plus a correction for the items the user rated.
    """
    factors = [col("factors")[i] for i in range(rank)]

    def weighted_sums(weight: Column) -> Column:
        return array(
            *[coalesce(F.sum(weight * factor), lit(0.0)) for factor in factors]
        )

    baseline, *gram = map(
        np.array, items.agg(*map(weighted_sums, [col("mean"), *factors])).first()
    )

    @arrow_udf("array<double>")
    def solve(corrections: pa.Array) -> pa.Array:
        return from_matrix(
            solve_nnls_shared_gram(np.array(gram), baseline + to_matrix(corrections))
        )

    return (
        skew_aware_join(cells, items, ["item"], "left")
        .groupBy("user")
        .agg(weighted_sums(col("rating") - col("mean")).alias("corrections"))
        .select("user", solve("corrections").alias("factors"))
    )
