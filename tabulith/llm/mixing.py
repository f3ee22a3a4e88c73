"""Mix data sources according to target weights using a low-discrepancy schedule.

Each source's documents are shuffled, repeated for as many epochs as its target needs, and split into
blocks with a fixed word count. Slot ``i`` of the mix is assigned to the source whose cumulative weight
interval contains the ``i``-th van der Corput point, and a source's ``r``-th slot gets its ``r``-th
block. Any contiguous range of the mix therefore matches the target proportions much more closely than
random sampling would. Only ids and sizes are sorted, always with range partitioning, so no source has
to fit in a single task.
"""

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    md5,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    struct,
    to_json,
    transform,
    try_divide,
    unhex,
    xxhash64,
)

from tabulith.llm.frames import (
    array_range,
    join_lookup,
    let,
    null_to_empty,
    materialize,
)
from tabulith.operators.joins import join_group_summary
from tabulith.operators.ordering import add_group_row_number, running_totals

BLOCK_WORDS = 2048
MAX_EPOCHS = 3.0

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
# Bin size, in points, for the range join between points and cumulative weight intervals.
_CELL_POINTS = 4096


def compute_document_sizes(documents: DataFrame) -> DataFrame:
    """Return each document's ``key``, ``doc_id``, ``source`` and ``size`` in words, split on ASCII whitespace.

    Null text has size 0, and a null source is treated like any other. Rows with the same id, source
    and text are deduplicated; all others, including those with null ids, are distinguished by ``key``.
    Other columns are ignored, and empty input produces an empty mix.
    """
    size = regexp_count(null_to_empty("text"), lit(f"[^{_WHITESPACE_CHARS}]+")).cast(
        "bigint"
    )
    return materialize(
        documents.select(
            _key().alias("key"), "doc_id", "source", size.alias("size")
        ).distinct()
    )


def compute_source_targets(
    sizes: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
) -> DataFrame:
    """Allocate ``fraction`` of all words to sources by ``weight``, returning ``source``, ``source_size``, ``target``.

    Each target is capped at ``max_epochs`` times its source's size, and the excess is redistributed by
    weight while any source has capacity. A source without a positive weight gets target 0, and
    multiple weights for the same source are summed.
    """
    sources = join_group_summary(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        weights.groupBy("source").agg(
            F.sum(col("weight").cast("double")).alias("weight")
        ),
        ["source"],
    ).withColumn("weight", greatest("weight", lit(0.0)))
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)

    # Water-filling: sources saturate in order of cap / weight. Each row gives the words per unit of weight if all
    # earlier sources are capped. Capping too few or too many can only lower that level, so take the maximum.
    sum_columns = {"caps": cap, "weights": weight, "words": col("source_size")}
    cumulative = materialize(
        running_totals(
            sources,
            [],
            [try_divide(cap, weight).asc_nulls_last(), "source"],
            sum_columns,
        )
    )
    remaining_words = col("words_total") * fraction - (col("caps") - cap)
    remaining_weight = col("weights_total") - col("weights") + weight
    words_per_weight = (
        cumulative.where(weight > 0)
        .agg(F.max(try_divide(remaining_words, remaining_weight)))
        .first()[0]
        or 0.0
    )
    return cumulative.select(
        "source", "source_size", least(cap, weight * words_per_weight).alias("target")
    )


def schedule_mix(
    sizes: DataFrame, targets: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 0
) -> DataFrame:
    """Schedule the output of ``compute_document_sizes`` as document chunks, ordered by ``slot`` and ``offset``.

    A chunk is ``n_words`` words starting at ``first_word`` of the document with that ``key``, in the
    given ``epoch``. Each source contributes exactly its rounded target, and only its last block can be
    partial. Slot numbers may have gaps. Documents without words produce no chunks, and long ones span
    several blocks. The schedule is deterministic for given rows and seed; the key breaks ties in the shuffle.
    """
    target_words = F.round("target").cast("bigint").alias("words")
    quotas = materialize(
        targets.select(
            struct("source").alias("stream"), "source_size", target_words
        ).where("words > 0")
    )
    blocks = _build_shuffled_blocks(sizes, quotas, block_words, seed)
    slots = _assign_block_slots(
        quotas.select("stream", ceil(col("words") / block_words).alias("blocks"))
    )
    return blocks.join(slots, ["stream", "block"]).select(
        "slot", "offset", "key", "epoch", "first_word", "n_words"
    )


def extract_mixed_texts(documents: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return one row per ``schedule_mix`` chunk, with its document columns, schedule columns and sliced ``text``.

    Concatenating a document's chunks from one epoch in order reproduces its text exactly. Schedule
    columns replace document columns of the same name.
    """
    schedule_columns = [name for name in schedule.columns if name != "key"]
    chunks_by_key = schedule.groupBy("key").agg(
        collect_list(struct(*schedule_columns)).alias("pieces")
    )
    rows = documents.select(
        _key().alias("key"), struct("*").alias("row")
    ).dropDuplicates(["key"])

    def add_chunk_text(words: Column, chunk: Column) -> Column:
        text = array_join(F.slice(words, chunk["first_word"] + 1, chunk["n_words"]), "")
        return chunk.withField("text", text)

    words = regexp_extract_all(
        "row.text",
        lit(f"[{_WHITESPACE_CHARS}]*+[^{_WHITESPACE_CHARS}]++[{_WHITESPACE_CHARS}]*+"),
        0,
    )
    chunks = let(
        words,
        lambda words: transform("pieces", lambda chunk: add_chunk_text(words, chunk)),
    )
    replaced_names = {name.lower() for name in (*schedule_columns, "text")}
    passthrough_columns = [
        col("row")[name].alias(name)
        for name in documents.columns
        if name.lower() not in replaced_names
    ]
    return rows.join(chunks_by_key, "key").select(*passthrough_columns, inline(chunks))


def van_der_corput(index: Column, bits: int) -> Column:
    """Return the ``index``-th base-2 van der Corput point scaled by ``2 ** bits``, i.e. the bit-reversed index."""
    reversed_bits = [
        shiftleft(shiftright(index, bit).bitwiseAND(1), bits - 1 - bit)
        for bit in range(bits)
    ]
    return functools.reduce(
        lambda left, right: left + right, reversed_bits, lit(0).cast("bigint")
    )


def _key() -> Column:
    return unhex(
        md5(
            to_json(
                struct(
                    "doc_id", "source", xxhash64(null_to_empty("text")).alias("text")
                )
            )
        )
    )


def _overlapping_units(start: Column, end: Column, unit_size: int) -> Column:
    return sequence(floor(start / unit_size), floor((end - 1) / unit_size))


def _assign_block_slots(sources: DataFrame) -> DataFrame:
    """Assign a ``slot`` to each ``block`` of each ``stream``.

    The first ``2 ** bits`` points are evenly spaced, so an interval whose length is a source's block
    count contains exactly that many points. Points outside all intervals leave their slots unused.
    """
    intervals = materialize(
        running_totals(sources, [], ["stream"], {"end": col("blocks")})
    )
    bits = ((intervals.agg(F.max("end")).first()[0] or 1) - 1).bit_length()
    start = col("end") - col("blocks")
    end = col("end")
    binned_intervals = intervals.withColumn(
        "cell", explode(_overlapping_units(start, end, _CELL_POINTS))
    )
    points = (
        sources.sparkSession.range(2**bits)
        .toDF("slot")
        .withColumn("point", van_der_corput(col("slot"), bits))
    )
    slots = (
        points.withColumn("cell", floor(col("point") / _CELL_POINTS))
        .join(binned_intervals, "cell")
        .where((col("point") >= start) & (col("point") < end))
    )
    ranked = add_group_row_number(
        slots.select("stream", "slot"), ["stream"], ["slot"], "rank"
    )
    return ranked.select("stream", "slot", (col("rank") - 1).alias("block"))


def _build_shuffled_blocks(
    sizes: DataFrame, quotas: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Return the document chunks in each ``block`` of each ``stream``, reshuffling documents every epoch."""
    documents = join_lookup(
        sizes.where("size > 0").select(struct("source").alias("stream"), "key", "size"),
        quotas,
    )
    n_epochs = ceil(col("words") / col("source_size")).cast("int")
    repeated = documents.withColumn("epoch", explode(array_range(0, n_epochs)))
    shuffled = repeated.withColumn("draw", xxhash64(lit(seed), "epoch", "key"))
    with_offsets = running_totals(
        shuffled, ["stream"], ["epoch", "draw", "key"], {"end": col("size")}
    )

    start = col("end") - col("size")
    end = least("end", "words")
    block_start = col("block") * block_words
    chunk_start = greatest(start, block_start)
    chunk_end = least(end, block_start + block_words)
    return (
        with_offsets.where(start < end)
        .withColumn("block", explode(_overlapping_units(start, end, block_words)))
        .select(
            "stream",
            "block",
            "key",
            "epoch",
            (chunk_start - block_start).alias("offset"),
            (chunk_start - start).alias("first_word"),
            (chunk_end - chunk_start).alias("n_words"),
        )
    )
