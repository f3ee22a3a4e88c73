"""Random draws that depend only on a row's key and a seed.

``rand()`` depends on how rows are partitioned and ordered, so a retried task or a rerun can draw
differently. A hash of the key gives every row the same draw each time.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    lit,
    log,
    md5,
    pmod,
    shiftrightunsigned,
    sqrt,
    when,
    xxhash64,
)

from tabulith.functions import ColumnOrName, as_column

_MANTISSA_BITS = 52


def random_uniform(keys: Sequence[ColumnOrName], seed: int | Column) -> Column:
    """A uniform draw strictly between 0 and 1."""
    bits = shiftrightunsigned(xxhash64(lit(seed), *keys), 64 - _MANTISSA_BITS)
    return (bits + 0.5) / float(2**_MANTISSA_BITS)


def random_normal(keys: Sequence[ColumnOrName], seed: int) -> Column:
    """A standard normal draw, by the Box-Muller transform."""
    radius = sqrt(-2 * log(random_uniform([*keys, lit("radius")], seed)))
    return radius * cos(2 * math.pi * random_uniform([*keys, lit("angle")], seed))


def random_bucket(
    keys: Sequence[ColumnOrName], buckets: int | Column, seed: int = 0
) -> Column:
    """One of ``buckets`` equally likely numbers, from 0."""
    return pmod(xxhash64(lit(seed), *keys), lit(buckets)).cast("int")


def md5_prefix_below(key: ColumnOrName, digits: str) -> Column:
    """True if the MD5 digest of the key's text starts below these hexadecimal digits; "8" picks half.

    Any other tool can repeat a split that is made this way.
    """
    return md5(as_column(key).cast("string")) < digits


def holdout_split(
    labelled: Column,
    keys: Sequence[ColumnOrName],
    share: float,
    seed: int,
    held_out: str = "test",
) -> Column:
    """Name each row's part: ``held_out`` for a share of labelled rows, 'train' or 'unlabelled'."""
    part = when(random_uniform(keys, seed) < share, held_out).otherwise("train")
    return when(labelled, part).otherwise("unlabelled")
