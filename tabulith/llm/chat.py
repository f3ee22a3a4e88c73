"""Format conversations as training windows within a token budget, using only Spark SQL functions.

A turn is serialized as ``<turn ROLE>``, a line feed, its text, ``</turn>`` and a line feed. Any
marker-like sequence in the text is escaped with an extra backslash after its ``<``, which is
removed on parsing. Roles are URL-encoded.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    explode,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substr,
    transform,
    url_decode,
    url_encode,
    when,
    zip_with,
)

from tabulith.functions import ColumnOrName
from tabulith.llm.frames import (
    array_range,
    join_lookup,
    let,
    null_to_empty,
    materialize,
)
from tabulith.operators.ordering import running_totals

BUDGET_TOKENS = 2048
HISTORY_TURNS = 2
SEGMENT_TURNS = 1024
# Per-turn overhead: the two markers and the role.
TEMPLATE_TOKENS = 3

_TURN_PATTERN = r"(?s)<turn ([^>]*)>\n(.*?)</turn>\n"
_WORD_CHAR_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F\u3040-\u9FFF]"


def estimate_tokens(text: Column) -> Column:
    """Estimate tokens without a vocabulary: one per symbol, Han or kana character, or run of up to eight word characters."""
    return regexp_count(text, lit(rf"{_WORD_CHAR_PATTERN}{{1,8}}|\S"))


def escape(text: ColumnOrName) -> Column:
    """Escape marker-like sequences so the text can be embedded between turn markers."""
    return regexp_replace(text, r"<(?=\\*+/?turn)", r"<\\")


def unescape(text: ColumnOrName) -> Column:
    """Undo ``escape``."""
    return regexp_replace(text, r"<\\(?=\\*+/?turn)", "<")


def format_windows(
    turns: DataFrame,
    budget: int = BUDGET_TOKENS,
    history: int = HISTORY_TURNS,
    count_tokens: Callable[[Column], Column] = estimate_tokens,
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Pack the turns (``conv_id``, ``turn``, ``role``, ``text``) of each conversation into windows.

    A window contains the leading system turn, if any; up to ``history`` earlier turns, if they fit;
    and as many new turns as fit in ``budget``. Every turn is new in exactly one window. Turns are
    never truncated, so a window with one new turn may exceed the budget. Conversations longer than
    ``segment_turns`` turns are split across tasks, which does not affect their windows.

    Returns ``conv_id``; ``first_turn``, the zero-based index of the first new turn, which orders the
    windows; ``n_repeated``, the number of leading context-only turns; ``n_tokens``; an ``over_budget``
    flag; the ``text``; and ``loss_spans``, the half-open code point ranges of the new assistant texts.

    Turns are ordered by ``turn``, nulls last, then by role and text. Duplicate rows are kept as separate turns.
    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Empty
    input produces no windows, and other columns are ignored.
    """
    return format_segments(turns, budget, history, count_tokens, segment_turns).select(
        "conv_id", inline("windows")
    )


def format_segments(
    turns: DataFrame,
    budget: int = BUDGET_TOKENS,
    history: int = HISTORY_TURNS,
    count_tokens: Callable[[Column], Column] = estimate_tokens,
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Return the ``format_windows`` output as one ``windows`` array per ``conv_id`` and zero-based ``segment``.

    A segment contains the windows that start within one chunk of ``segment_turns`` turns. ``whole`` is true
    if the conversation fits in a single chunk. This lets callers process such conversations in place,
    so only the longer ones need another shuffle.
    """
    if not 0 <= history < segment_turns:
        raise ValueError("history must be at least 0 and below segment_turns.")
    entry = struct(
        isnull("turn").alias("unnumbered"),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    entries_df = turns.select(
        struct("conv_id").alias("conversation"), entry.alias("entry")
    )

    def count_turn_tokens(text: Column) -> Column:
        return count_tokens(escape(text)) + TEMPLATE_TOKENS

    segments_df = (
        _assign_segments(entries_df, count_turn_tokens, budget, history, segment_turns)
        .groupBy("conversation", "start", "whole")
        .agg(
            sort_array(collect_list("entry")).alias("turns"),
            count_if("carried").cast("int").alias("carried"),
        )
    )
    start, carried = col("start"), col("carried")
    token_sums = _prefix_sums(
        transform("turns", lambda turn: count_turn_tokens(turn["text"]))
    )

    def build_windows(turns: Column) -> Column:
        return let(
            token_sums,
            lambda sums: _Segment(
                turns, sums, start, carried, budget, history
            ).windows(),
        )

    escaped_turns = transform(
        "turns", lambda turn: _turn_struct(turn["role"], escape(turn["text"]))
    )
    segment_idx = floor(start / segment_turns).alias("segment")
    return segments_df.select(
        "conversation.conv_id",
        segment_idx,
        "whole",
        let(escaped_turns, build_windows).alias("windows"),
    )


def parse_turns(text: ColumnOrName) -> Column:
    """Parse a formatted window back into the original ``role`` and ``text`` of each turn."""
    roles, texts = (
        regexp_extract_all(text, lit(_TURN_PATTERN), group) for group in (1, 2)
    )
    return zip_with(
        roles,
        texts,
        lambda role, turn_text: _turn_struct(url_decode(role), unescape(turn_text)),
    )


def extract_targets(text: ColumnOrName, loss_spans: ColumnOrName) -> Column:
    """Return the unescaped texts covered by a window's loss mask."""
    targets = transform(
        loss_spans,
        lambda span: substr(text, span["start"] + 1, span["end"] - span["start"]),
    )
    return transform(targets, unescape)


def _assign_segments(
    entries_df: DataFrame,
    count_turn_tokens: Callable[[Column], Column],
    budget: int,
    history: int,
    segment_turns: int,
) -> DataFrame:
    """Tag each turn with its segment's ``start``, and replicate the context turns each segment needs as ``carried``."""
    default_cols = {
        "start": lit(0).cast("bigint"),
        "carried": lit(False),
        "whole": lit(True),
    }
    turn_counts_df = entries_df.groupBy("conversation").agg(count("*").alias("n_turns"))
    long_convs_df = materialize(turn_counts_df.where(col("n_turns") > segment_turns))
    if long_convs_df.isEmpty():
        return entries_df.withColumns(default_cols)

    flagged_df = join_lookup(entries_df, long_convs_df, "left")
    # Duplicate rows are interchangeable, so any tiebreaker works to distribute them across partitions.
    salted_df = flagged_df.where(isnotnull("n_turns")).withColumn(
        "origin", spark_partition_id()
    )
    increments = {"place": lit(1), "tokens": count_turn_tokens(col("entry.text"))}
    totals_df = running_totals(
        salted_df, ["conversation"], ["entry", "origin"], increments
    )
    indexed_df = materialize(
        totals_df.select(
            "conversation",
            "entry",
            "n_turns",
            "tokens",
            (col("place") - 1).alias("place"),
        )
    )

    start = col("start")
    end = col("end")
    n_system = col("system")
    required_indices = concat(
        array_range(0, n_system), array_range(greatest(n_system, start - history), end)
    )
    assignments_df = (
        _compute_segment_bounds(indexed_df, budget, history, segment_turns)
        .withColumn("start", when(start == n_system, 0).otherwise(start))
        .select("conversation", "start", explode(required_indices).alias("place"))
    )
    segmented_df = indexed_df.join(assignments_df, ["conversation", "place"]).select(
        "conversation",
        "entry",
        "start",
        (col("place") < start).alias("carried"),
        lit(False).alias("whole"),
    )
    return (
        flagged_df.where(isnull("n_turns"))
        .drop("n_turns")
        .withColumns(default_cols)
        .unionByName(segmented_df)
    )


def _compute_segment_bounds(
    indexed_df: DataFrame, budget: int, history: int, segment_turns: int
) -> DataFrame:
    """Split long conversations at window boundaries into ``(conversation, system, start, end)``, using only token counts.

    Each window's start depends on all earlier windows. However, each chunk of turns can independently map
    every possible entry turn to its exit turn. Pointer doubling then follows those links from the first
    turn in a logarithmic number of iterations.
    """
    n_system = (col("entry.role") == "system").cast("bigint")
    system_df = indexed_df.where(col("place") == 0).select(
        "conversation",
        n_system.alias("system"),
        (n_system * col("tokens")).alias("fixed"),
    )
    links_df = materialize(
        _link_segment_starts(
            indexed_df, materialize(system_df), budget, history, segment_turns
        )
    )
    visited_df = links_df.where(col("start") == col("system"))
    jumps_df = links_df.select("conversation", "start", col("end").alias("target"))
    while True:
        targets_df = visited_df.join(jumps_df, ["conversation", "start"]).select(
            "conversation", col("target").alias("start")
        )
        frontier_df = materialize(targets_df.join(links_df, ["conversation", "start"]))
        if frontier_df.isEmpty():
            return visited_df
        visited_df = visited_df.unionByName(frontier_df)
        next_jumps_df = jumps_df.toDF("conversation", "target", "beyond")
        doubled_df = jumps_df.join(next_jumps_df, ["conversation", "target"]).select(
            "conversation", "start", "beyond"
        )
        jumps_df = materialize(doubled_df.toDF(*jumps_df.columns))


def _link_segment_starts(
    indexed_df: DataFrame,
    system_df: DataFrame,
    budget: int,
    history: int,
    segment_turns: int,
) -> DataFrame:
    """Map each candidate window ``start`` to ``end``, the first resulting window start beyond its chunk."""
    max_turns = budget // TEMPLATE_TOKENS + 1
    turn_idx, min_idx = col("place"), col("low")
    first_chunk = floor(greatest(turn_idx - max_turns, lit(0)) / segment_turns)
    last_chunk = floor(
        least(turn_idx + history + 1, col("n_turns") - 1) / segment_turns
    )
    # Collect token prefix sums per chunk, from turn ``low`` to the furthest turn its windows can reach.
    chunks_df = (
        indexed_df.select(
            "conversation",
            "place",
            "tokens",
            explode(sequence(first_chunk, last_chunk)).alias("stretch"),
        )
        .groupBy("conversation", "stretch")
        .agg(
            F.min("place").alias("low"),
            array_prepend(sort_array(collect_list("tokens")), 0).alias("sums"),
        )
    )
    chunk_start = greatest(col("stretch") * segment_turns, "system")
    chunk_end = least((col("stretch") + 1) * segment_turns, min_idx + size("sums") - 1)

    def fits_budget(context_start: Column, end: Column) -> Column:
        start_sum, end_sum = (
            get("sums", (turn - min_idx).cast("int")) for turn in (context_start, end)
        )
        return col("fixed") + end_sum - start_sum <= budget

    def find_next_start(window_start: Column) -> Column:
        steps = lit([2**bit for bit in reversed(range(max_turns.bit_length()))])
        return let(
            _context_start(window_start, col("system"), history, fits_budget),
            lambda context: aggregate(
                steps,
                window_start + 1,
                lambda end, step: when(
                    fits_budget(context, end + step), end + step
                ).otherwise(end),
            ),
        )

    def prepend_exit(exits: Column, next_start: Column) -> Column:
        cached_exit = element_at(exits, (next_start - chunk_end).cast("int"))
        return concat(
            array(when(next_start >= chunk_end, next_start).otherwise(cached_exit)),
            exits,
        )

    next_starts = reverse(
        transform(array_range(chunk_start, chunk_end), find_next_start)
    )
    exits = aggregate(next_starts, array().cast("array<bigint>"), prepend_exit)
    exploded_df = join_lookup(chunks_df, system_df).select(
        "*", posexplode(exits).alias("offset", "end")
    )
    return exploded_df.select(
        "conversation", "system", (chunk_start + col("offset")).alias("start"), "end"
    )


def _context_start(
    first_new: Column,
    n_system: Column,
    history: int,
    fits: Callable[[Column, Column], Column],
) -> Column:
    """Return the index at which the context starts for a window whose first new turn is ``first_new``."""
    candidates = F.filter(
        array_range(greatest(n_system, first_new - history), first_new),
        lambda i: fits(i, first_new + 1),
    )
    return coalesce(array_min(candidates), first_new)


def _prefix_sums(values: Column) -> Column:
    """Return the prefix sums of a bounded-size array, starting with 0."""
    zero = array(lit(0).cast("bigint"))
    return aggregate(
        values, zero, lambda acc, x: concat(acc, array(element_at(acc, -1) + x))
    )


class _Segment:
    """Column expressions over a segment's escaped turns: ``carried`` context turns, then the turns from index ``start``."""

    def __init__(
        self,
        turns: Column,
        token_sums: Column,
        start: Column,
        carried: Column,
        budget: int,
        history: int,
    ) -> None:
        self._turns = turns
        self._sums = token_sums
        self._start = start
        self._carried = carried
        self._budget, self._history = budget, history
        self._system = (turns[0]["role"] == "system").cast("int")

    def windows(self) -> Column:
        """Build the windows, starting a new one whenever a turn would push the current one over the budget."""
        first_new = greatest(self._system, self._carried)

        def add_turn(window_starts: Column, turn: Column) -> Column:
            fits_budget = (
                self._tokens(element_at(window_starts, -1)["context"], turn + 1)
                <= self._budget
            )
            return when(fits_budget, window_starts).otherwise(
                concat(window_starts, array(self._opening(turn)))
            )

        def render_all(window_starts: Column) -> Column:
            def get_end(window_idx: Column) -> Column:
                return coalesce(
                    get(window_starts, window_idx + 1)["new"], size(self._turns)
                )

            return transform(
                window_starts,
                lambda window_start, i: self._render(window_start, get_end(i), i),
            )

        remaining_indices = array_range(first_new + 1, size(self._turns))
        return aggregate(
            remaining_indices, array(self._opening(first_new)), add_turn, render_all
        )

    def _tokens(self, start_idx: Column, end_idx: Column) -> Column:
        """Return the token count of the system turn plus the turns in ``[start_idx, end_idx)``."""
        return (
            self._sums[self._system] + get(self._sums, end_idx) - self._sums[start_idx]
        )

    def _opening(self, first_new: Column) -> Column:
        context = _context_start(
            first_new,
            self._system,
            self._history,
            lambda *bounds: self._tokens(*bounds) <= self._budget,
        )
        return struct(context.alias("context"), first_new.alias("new"))

    def _render(self, window_start: Column, end: Column, window_idx: Column) -> Column:
        context = window_start["context"]
        first_new = window_start["new"]
        is_first = (window_idx == 0) & (self._carried == 0)
        n_repeated = when(is_first, 0).otherwise(self._system + first_new - context)
        turns = concat(
            F.slice(self._turns, 1, self._system),
            F.slice(self._turns, context + 1, end - context),
        )

        def build_window(turns: Column) -> Column:
            return struct(
                (
                    self._start + when(is_first, 0).otherwise(first_new - self._carried)
                ).alias("first_turn"),
                n_repeated.alias("n_repeated"),
                self._tokens(context, end).alias("n_tokens"),
                (self._tokens(context, end) > self._budget).alias("over_budget"),
                array_join(transform(turns, _format_turn), "").alias("text"),
                _loss_spans(turns, n_repeated).alias("loss_spans"),
            )

        return let(turns, build_window)


def _turn_struct(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))


def _format_header(turn: Column) -> Column:
    return concat(lit("<turn "), url_encode(turn["role"]), lit(">\n"))


def _format_turn(turn: Column) -> Column:
    return concat(_format_header(turn), turn["text"], lit("</turn>\n"))


def _loss_spans(turns: Column, n_repeated: Column) -> Column:
    target_indices = F.filter(
        array_range(n_repeated, size(turns)),
        lambda turn: turns[turn]["role"] == "assistant",
    )

    def build_span(offsets: Column, turn: Column) -> Column:
        start = offsets[turn].cast("int") + length(_format_header(turns[turn]))
        return struct(
            start.alias("start"), (start + length(turns[turn]["text"])).alias("end")
        )

    offsets = _prefix_sums(transform(turns, lambda turn: length(_format_turn(turn))))
    return let(
        offsets,
        lambda offsets: transform(
            target_indices, lambda turn: build_span(offsets, turn)
        ),
    )
