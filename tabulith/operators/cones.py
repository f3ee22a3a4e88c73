"""A cone tree over dense vectors (Ram and Gray, 2012), used to prune maximum inner product search.

A *cone* covers vectors that lie within the angle ``aperture`` of its unit ``axis`` and whose L2 norm is at most
``longest``. ``least`` is their minimum rank, used for tie-breaking. A single vector is a degenerate cone.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tabulith.operators.batches import from_matrix, to_matrix
from tabulith.operators.bound_trees import (
    BRANCHING_FACTOR,
    Pairs,
    descend,
    level_widths,
)

CONE_SCHEMA = "axis array<double>, aperture double, longest double, least bigint"

# An angle computed from a cosine near 1 can be off by the square root of machine epsilon.
_ANGLE_TOLERANCE = 1e-6


class Cones(NamedTuple):
    """Bounding cones stored as parallel arrays."""

    axis: np.ndarray
    aperture: np.ndarray
    longest: np.ndarray
    least: np.ndarray

    @classmethod
    def of_vectors(cls, vectors: np.ndarray, ranks: np.ndarray) -> "Cones":
        return cls(
            _unit_vectors(vectors),
            np.zeros(len(vectors)),
            np.linalg.norm(vectors, axis=1),
            ranks,
        )

    @classmethod
    def of_table(cls, table: pa.Table) -> "Cones":
        return cls(
            to_matrix(table["axis"]),
            *[table[name].to_numpy() for name in cls._fields[1:]]
        )

    def to_table(self) -> pa.Table:
        return pa.table(self._replace(axis=from_matrix(self.axis))._asdict())

    def merged(self, width: int) -> "Cones":
        """Merge each group of ``width`` consecutive cones into one bounding cone."""
        starts = np.arange(0, len(self.axis), width)
        axis = _unit_vectors(np.add.reduceat(self.axis, starts))
        outer_angles = (
            _angles(self.axis, axis[np.arange(len(self.axis)) // width]) + self.aperture
        )
        apertures, max_norms = (
            np.maximum.reduceat(values, starts)
            for values in (outer_angles, self.longest)
        )
        return Cones(
            axis, apertures, max_norms, np.minimum.reduceat(self.least, starts)
        )

    def bounds(
        self,
        queries: "Cones",
        rows: np.ndarray,
        nodes: np.ndarray,
        openness: float = 1.0,
    ) -> np.ndarray:
        """For each (query, cone) pair, return an upper bound on the query's inner product with any vector in the cone.

        ``openness`` scales the aperture. A value below 1 gives a heuristic estimate instead of a bound.
        """
        min_angles = (
            _angles(queries.axis[rows], self.axis[nodes])
            - openness * self.aperture[nodes]
        ).clip(0, np.pi / 2)
        return (
            queries.longest[rows]
            * self.longest[nodes]
            * (np.cos(min_angles) + _ANGLE_TOLERANCE)
        )


class ConeTree:
    """A hierarchy of bounding cones over consecutive leaves. ``tested`` counts the bounds computed."""

    def __init__(self, leaves: Cones) -> None:
        self._count, self.tested = len(leaves.axis), 0
        self._levels = [leaves.merged(width) for width in level_widths(self._count)]

    def promising(self, queries: Cones, beam_width: int) -> Pairs:
        """Return up to ``beam_width`` leaves per query, found by a beam search that scores cones along their axes."""
        rows = np.arange(len(queries.axis))[:, None]
        nodes = np.zeros((len(queries.axis), 1), np.int64)
        for level in self._levels[1:]:
            nodes = (
                BRANCHING_FACTOR * nodes[:, :, None] + np.arange(BRANCHING_FACTOR)
            ).reshape(len(rows), -1)
            if nodes.shape[1] > beam_width:
                clipped_nodes = nodes.clip(max=len(level.axis) - 1)
                scores = np.where(
                    nodes == clipped_nodes,
                    level.bounds(queries, rows, clipped_nodes, openness=0),
                    -1,
                )
                self.tested += scores.size
                nodes = np.take_along_axis(
                    nodes,
                    np.lexsort((level.least[clipped_nodes], -scores))[:, :beam_width],
                    axis=1,
                )
        return np.nonzero(nodes < self._count)[0], nodes[nodes < self._count]

    def candidates(self, queries: Cones, thresholds: np.ndarray) -> Iterator[Pairs]:
        """Yield the (query, leaf) pairs that remain after pruning the subtrees that fail ``may_win``."""
        rows = np.arange(len(thresholds))
        return descend(
            self._count,
            rows,
            lambda level, *pairs: self.may_win(queries, thresholds, *pairs, level),
        )

    def may_win(
        self,
        queries: Cones,
        thresholds: np.ndarray,
        rows: np.ndarray,
        nodes: np.ndarray,
        level: int = -1,
    ) -> np.ndarray:
        """Return a mask of the (query, node) pairs whose upper bound exceeds the query's threshold.

        A tie passes if the node's minimum rank is at most the query's ``least``. Nodes are leaves by default.
        """
        self.tested += len(rows)
        bounds = self._levels[level].bounds(queries, rows, nodes)
        ranks = self._levels[level].least[nodes]
        return (bounds > thresholds[rows]) | (
            (bounds == thresholds[rows]) & (ranks <= queries.least[rows])
        )


def order_by_direction(vectors: np.ndarray) -> np.ndarray:
    """Return a permutation in which aligned blocks of 2, 4, 8, ... vectors have similar direction and norm.

    As in a k-d tree, each block is halved along the dimension with the largest spread: either a
    coordinate of the unit vector or the relative norm.
    """
    norms = np.linalg.norm(vectors, axis=1)
    points = np.column_stack([_unit_vectors(vectors), norms])
    order = np.arange(len(vectors))
    for bits in range((len(vectors) - 1).bit_length(), 1, -1):
        starts = np.arange(0, len(order), 2**bits)
        block_ids = np.arange(len(order)) >> bits
        maxima = np.maximum.reduceat(points[order], starts)
        spreads = maxima - np.minimum.reduceat(points[order], starts)
        spreads[:, -1] /= np.where(maxima[:, -1] > 0, maxima[:, -1], 1)
        order = order[
            np.lexsort((points[order, spreads.argmax(axis=1)[block_ids]], block_ids))
        ]
    return order


def _unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """Normalise vectors to unit length. Any direction is valid for a zero vector, so it maps to the diagonal."""
    nonzero_vectors = np.where(
        np.linalg.norm(vectors, axis=1, keepdims=True) > 0, vectors, 1.0
    )
    return nonzero_vectors / np.linalg.norm(nonzero_vectors, axis=1, keepdims=True)


def _angles(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.arccos(np.einsum("...f,...f->...", left, right).clip(-1, 1))
