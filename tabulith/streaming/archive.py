"""Stream deduplication that tracks every stored digest in tables instead of streaming state.

Digests are sorted by ``bucket``, their first two bytes, so a lookup skips the row groups and pages
of all other buckets. Lookups first probe a Bloom filter of two to four bytes per digest. The filter is
a table of 64-bit words, and all bits for a digest fall in one word, so probing takes a single join. It rules
out nearly all new digests, and only the buckets of the remaining candidates are read.
"""

import functools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    collect_set,
    conv,
    expr,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

from tabulith.operators.joins import broadcast_if_small
from tabulith.operators.reshape import union_by_name
from tabulith.sources.store import Store

BATCHES_PER_COMPACTION = 16
MIN_BLOOM_FILTER_WORDS = 1024

# These give a false positive rate of about 1 in 250 when the filter is at capacity.
_DIGESTS_PER_WORD = 4
_BITS_PER_DIGEST = 6
# Compaction moves the recent digests to the old table once they reach this fraction of the total.
_RECENT_FRACTION = 1 / 16


@dataclass(frozen=True)
class DigestArchive:
    """A set of binary ``digest`` values, stored in the tables ``<name>_filter``, ``<name>_recent`` and ``<name>_old``.

    The Bloom filter is updated first, and a digest is written to its new table before removal from the previous one.
    A failure at any point may therefore leave a harmless duplicate, but never loses a digest.
    """

    store: Store
    name: str

    def unseen(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the archive. ``rows`` should be materialized."""
        if not self._tables("recent", "old"):
            return rows
        candidates_df = broadcast_if_small(self.suspects(rows))
        buckets = candidates_df.agg(collect_set(_digest_bucket())).first()[0]
        if not buckets:
            return rows
        duplicates_df = (
            self._digests()
            .where(expr(f"bucket IN ({', '.join(map(str, buckets))})"))
            .join(candidates_df, "digest")
        )
        return rows.join(
            broadcast_if_small(duplicates_df), "digest", "left_anti"
        ).select(*rows.columns)

    def suspects(self, rows: DataFrame) -> DataFrame:
        """Return the digests in ``rows`` that match the Bloom filter, including false positives."""
        probes_df = broadcast_if_small(
            rows.select(
                "digest",
                _bloom_word_index(self._filter_words()),
                _bloom_bit_mask().alias("own_bits"),
            )
        )
        words_by_digest = (
            self.store.read(self._filter)
            .join(probes_df, "word")
            .groupBy("digest", "own_bits")
        )
        all_bits_set = bit_or("bits").bitwiseAND(col("own_bits")) == col("own_bits")
        return (
            words_by_digest.agg(all_bits_set.alias("all_set"))
            .where("all_set")
            .select("digest")
        )

    def add(self, rows: DataFrame) -> None:
        """Add the digests of the materialized ``rows``, rebuilding the Bloom filter whenever the total doubles."""
        new_digests_df = rows.select(_digest_bucket().alias("bucket"), "digest")
        all_digests_df = union_by_name([new_digests_df, *self._tables("recent", "old")])
        total_count = all_digests_df.count()
        words = self._filter_words()
        if total_count < words * _DIGESTS_PER_WORD:
            self.store.append(self._filter, _build_bloom_filter(new_digests_df, words))
            self.store.append(f"{self.name}_recent", _sort_by_bucket(new_digests_df))
            if len(self.store.folders(self._filter)) > BATCHES_PER_COMPACTION:
                self._compact(total_count)
        else:
            words = max(MIN_BLOOM_FILTER_WORDS, 2 * total_count // _DIGESTS_PER_WORD)
            self.store.replace(self._filter, _build_bloom_filter(all_digests_df, words))
            self.store.replace(f"{self.name}_old", _sort_by_bucket(all_digests_df))
            self.store.replace(f"{self.name}_recent", new_digests_df.limit(0))

    def _compact(self, total_count: int) -> None:
        """Compact the small per-batch table versions, at about the cost of one scan of the filter."""
        self.store.replace(
            self._filter, _merge_bloom_filters(self.store.read(self._filter))
        )
        [recent_df] = self._tables("recent")
        if recent_df.count() >= _RECENT_FRACTION * total_count:
            self.store.append(f"{self.name}_old", _sort_by_bucket(recent_df))
            recent_df = recent_df.limit(0)
        self.store.replace(f"{self.name}_recent", _sort_by_bucket(recent_df))

    @property
    def _filter(self) -> str:
        return f"{self.name}_filter"

    def _filter_words(self) -> int:
        return next(
            (
                row.words
                for filter_df in self._tables("filter")
                for row in filter_df.select("words").take(1)
            ),
            0,
        )

    def _digests(self) -> DataFrame:
        return union_by_name(self._tables("recent", "old"))

    def _tables(self, *parts: str) -> list[DataFrame]:
        return [
            self.store.read(table_name)
            for suffix in parts
            if self.store.has(table_name := f"{self.name}_{suffix}")
        ]


def _digest_bucket() -> Column:
    return conv(F.hex(substring("digest", 1, 2)), 16, 10).cast("int")


def _sort_by_bucket(digests_df: DataFrame) -> DataFrame:
    return digests_df.orderBy("bucket", "digest")


def _bloom_word_index(words: int) -> Column:
    return pmod(xxhash64("digest"), lit(words)).alias("word")


def _bloom_bit_mask() -> Column:
    hash_value = xxhash64("digest", lit("bits"))
    one = lit(1).cast("bigint")
    bit_positions = [
        pmod(shiftright(hash_value, 6 * index), 64).cast("int")
        for index in range(_BITS_PER_DIGEST)
    ]
    return functools.reduce(
        Column.bitwiseOR,
        [call_function("shiftleft", one, position) for position in bit_positions],
    )


def _build_bloom_filter(digests_df: DataFrame, words: int) -> DataFrame:
    return _merge_bloom_filters(
        digests_df.select(
            lit(words).cast("bigint").alias("words"),
            _bloom_word_index(words),
            _bloom_bit_mask().alias("bits"),
        )
    )


def _merge_bloom_filters(filter_df: DataFrame) -> DataFrame:
    return (
        filter_df.groupBy("words", "word")
        .agg(bit_or("bits").alias("bits"))
        .sortWithinPartitions("word")
    )
