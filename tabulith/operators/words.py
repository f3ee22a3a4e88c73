"""Word replacement and removal for token arrays, and term counting and ranking."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    conv,
    desc,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    lpad,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    when,
)

from tabulith.operators.batches import unchunk
from tabulith.operators.broadcasts import MAX_BROADCAST_BYTES, estimate_table_size
from tabulith.operators.joins import join_group_summary, skew_aware_join
from tabulith.operators.ordering import top_k_per_group
from tabulith.sources.workspace import checkpoint

MAX_INLINE_WORDS = 2000

# Two codes plus a space fit in the eight bytes that even the shortest string occupies in a Spark row.
_CODE_DIGITS, _CODE_BASE = 3, 36
MAX_CODES = _CODE_BASE**_CODE_DIGITS


def replace_words(
    rows: DataFrame,
    key: Sequence[str],
    column: str,
    replacements: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Replace words in the array ``column`` using a lookup table, preserving order and duplicates.

    ``replacements`` maps each unique ``word`` to its ``replacement``. Words with a null replacement
    are dropped, and unmatched words are left unchanged. A lookup table of up to
    ``max_broadcast_bytes`` is broadcast to avoid shuffling the text. A larger one is joined, in
    which case ``key`` must uniquely identify each row.
    """
    replacements = replacements.select("word", col("replacement").cast("string"))
    if (size := estimate_table_size(replacements)).bytes > max_broadcast_bytes:
        return _replace_by_join(checkpoint(rows), key, column, replacements, size.rows)
    broadcast_lookup = rows.sparkSession.sparkContext.broadcast(
        list(map(unchunk, replacements.toArrow().columns))
    )

    @arrow_udf("array<string>")
    def replace_tokens(token_arrays: pa.Array) -> pa.Array:
        tokens, (lookup_keys, lookup_values) = (
            token_arrays.flatten().dictionary_encode(),
            broadcast_lookup.value,
        )
        match_indices = pc.index_in(tokens.dictionary, value_set=lookup_keys)
        new_dictionary = pc.if_else(
            match_indices.is_valid(),
            lookup_values.take(match_indices),
            tokens.dictionary,
        )
        new_tokens = new_dictionary.take(tokens.indices)
        valid_cumsum = np.append(
            0, np.cumsum(new_tokens.is_valid().to_numpy(zero_copy_only=False))
        )
        offsets = token_arrays.offsets.to_numpy()
        return pa.ListArray.from_arrays(
            valid_cumsum[offsets - offsets[0]].astype(np.int32), new_tokens.drop_null()
        )

    return rows.withColumn(column, replace_tokens(column))


def _replace_by_join(
    rows: DataFrame,
    key: Sequence[str],
    column: str,
    replacements: DataFrame,
    count: int,
) -> DataFrame:
    tokens = rows.select(*key, posexplode(column).alias("_position", "_token"))
    new_token = when(isnull("word"), col("_token")).otherwise(col("replacement"))
    replaced_df = (
        skew_aware_join(
            tokens,
            replacements.withColumn("_token", col("word")),
            ["_token"],
            "left",
            count,
        )
        .where(new_token.isNotNull())
        .groupBy(*key)
        .agg(
            sort_array(collect_list(struct("_position", new_token.alias("word"))))[
                "word"
            ].alias("_words")
        )
    )
    words = coalesce("_words", array().cast("array<string>"))
    return (
        join_group_summary(rows, replaced_df, key)
        .withColumn(column, words)
        .drop("_words")
    )


def remove_words(
    rows: DataFrame,
    key: Sequence[str],
    column: str,
    stop_words: DataFrame,
    max_inline_words: int = MAX_INLINE_WORDS,
) -> DataFrame:
    """Remove every word listed in the ``word`` column of ``stop_words`` from the array ``column``.

    A list of up to ``max_inline_words`` is inlined in the query plan, which avoids a Python UDF.
    """
    words = [row.word for row in stop_words.select("word").take(max_inline_words + 1)]
    if len(words) <= max_inline_words:
        return rows.withColumn(column, F.filter(column, lambda word: ~word.isin(words)))
    return replace_words(
        rows, key, column, stop_words.withColumn("replacement", lit(None))
    )


def count_terms(documents: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the ``occurrences`` of each ``term`` in the array column ``terms``, per group."""
    tokens = documents.select(*by, explode_outer("terms").alias("term")).where(
        isnotnull("term")
    )
    return tokens.groupBy(*by, "term").agg(F.count("*").alias("occurrences"))


def build_term_codes(documents: DataFrame) -> DataFrame:
    """Map the most frequent terms to short, fixed-width codes that are cheap to shuffle: ``(term, code)``.

    Returns at most ``MAX_CODES`` rows regardless of corpus size. Codes never collide with a term in
    the documents, so encoded and unencoded terms can be mixed without ambiguity.
    """
    counts = checkpoint(count_terms(documents))
    frequent_terms = counts.orderBy(desc("occurrences"), "term").limit(MAX_CODES)
    # With a single partition, the generated IDs are consecutive from 0.
    encoded_id = conv(monotonically_increasing_id(), 10, _CODE_BASE)
    codes = frequent_terms.coalesce(1).select(
        "term", lpad(encoded_id, _CODE_DIGITS, "0").alias("code")
    )
    reserved_codes = counts.select(col("term").alias("code"))
    return checkpoint(
        codes.join(reserved_codes, "code", "left_anti").select("term", "code")
    )


def top_terms(counts: DataFrame, by: Sequence[str], k: int) -> DataFrame:
    """Return the ``k`` most frequent terms per group, with rank (``place``) and ``weight`` relative to the top term."""
    top_k = top_k_per_group(counts, by, [desc("occurrences"), "term"], k)
    weight = col("occurrences") / F.max("occurrences").over(Window.partitionBy(*by))
    return top_k.select(*by, "term", "occurrences", weight.alias("weight"), "place")
