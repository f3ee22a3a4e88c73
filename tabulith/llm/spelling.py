"""Group rare spelling variants in a corpus under frequent words at edit distance 1.

Every prefix of a word is a node in the trie of all words, and every suffix is a node in the trie of the
reversed words. Each word is indexed by (prefix, suffix) node id pairs: one per *gap*, where the pair skips
one character, and one per *cut*, where it skips none. Two words differ by one substitution if and only if
they share a gap, and by one insertion if and only if a gap of one is a cut of the other. Matching therefore
compares only integer pairs, never strings.

All words that share a pair are mutual neighbours, so they are counted per pair without a self-join.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    reverse,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from tabulith.llm.frames import array_range, join_lookup, let, materialize
from tabulith.llm.tries import compute_trie_paths
from tabulith.operators.hierarchy import find_roots
from tabulith.operators.ordering import add_global_row_number

LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"
MIN_LENGTH = 7
MIN_COUNT = 2
DOMINANCE_RATIO = 10


def extract_words(
    documents: DataFrame, letter_pattern: str = LETTER_PATTERN
) -> DataFrame:
    """Tokenize ``text`` into one ``(doc_id, word)`` row per maximal run of ``letter_pattern``, lowercasing only A-Z.

    Texts are never truncated, and null or empty texts produce no rows. Duplicate rows produce duplicate
    words, null ids are preserved, and other columns are dropped.
    """
    tokens = documents.select(
        "doc_id",
        explode(regexp_extract_all("text", lit(f"{letter_pattern}+"), 0)).alias("run"),
    )
    # ``lower`` is much faster than ``translate`` and is equivalent for ASCII-only tokens.
    is_ascii = octet_length("run") == F.length("run")
    ascii_lowercased = translate("run", string.ascii_uppercase, string.ascii_lowercase)
    return tokens.select(
        "doc_id", when(is_ascii, lower("run")).otherwise(ascii_lowercased).alias("word")
    )


def group_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    dominance: float = DOMINANCE_RATIO,
) -> DataFrame:
    """Map spelling variants to their canonical forms, given one row per occurrence of a ``word``.

    Returns ``(word, form, root, n, n_near, form_n)`` for every word of at least ``min_length`` code points
    that occurs ``n >= min_count`` times. ``n_near`` is the number of such words at Levenshtein distance 1.
    The most frequent of them (the first in sort order on a tie) is the word's ``form`` if it occurs
    ``form_n >= dominance * n`` times; otherwise both are null. ``root`` is found by following ``form`` transitively.

    Null words and other columns are ignored. Duplicate rows count as separate occurrences. The cost per
    word is linear in its length. Empty input returns no rows.
    """
    if dominance <= 1:
        raise ValueError(
            "A form must be commoner than its variants, so dominance must exceed 1."
        )
    word_counts = (
        occurrences.where(F.length("word") >= min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    # Assign ids so that the smallest id in any group of words is the preferred canonical form.
    words, _ = add_global_row_number(
        materialize(word_counts.where(col("n") >= min_count)), [desc("n"), "word"], "id"
    )

    neighbours = materialize(
        find_edit_neighbours(words).join(words.select("id", "n"), "id")
    )
    candidate_forms = words.select(
        col("id").alias("leader"), col("word").alias("form"), col("n").alias("form_n")
    )
    matched = join_lookup(neighbours, candidate_forms).where(
        col("form_n") >= dominance * col("n")
    )
    variants = materialize(matched.select("id", "leader", "form", "form_n"))
    root_ids = find_roots(
        variants.select(col("id").alias("node"), col("leader").alias("parent"))
    )
    roots = join_lookup(
        root_ids, words.select(col("id").alias("end"), col("word").alias("root"))
    )
    return (
        words.join(neighbours.select("id", "n_near"), "id", "left")
        .join(variants, "id", "left")
        .join(roots.select(col("node").alias("id"), "root"), "id", "left")
        .fillna({"n_near": 0})
        .select(
            "word",
            "form",
            coalesce("root", "word").alias("root"),
            "n",
            "n_near",
            "form_n",
        )
    )


def find_edit_neighbours(words: DataFrame) -> DataFrame:
    """Return ``(id, n_near, leader)`` for each word that has a neighbour at edit distance 1.

    Expects distinct ``(id, word)`` rows. ``leader`` is the smallest id among the word and its neighbours.
    A node pair has at most one word per letter of the alphabet plus one cut, so there are no hot keys.
    """
    pair_window = Window.partitionBy("prefix", "suffix")
    is_gap = col("is_gap")
    is_run_start = col("opens_run")
    substitutions = count_if(is_gap).over(pair_window) - 1
    deletions = when(is_run_start, count_if(~is_gap).over(pair_window)).otherwise(0)
    insertions = count_if(is_run_start).over(pair_window)
    match_counts = build_node_pairs(words).select(
        "id",
        when(is_gap, substitutions + deletions).otherwise(insertions).alias("met"),
        F.min("id").over(pair_window).alias("leader"),
    )
    return (
        match_counts.where(col("met") > 0)
        .groupBy("id")
        .agg(F.sum("met").alias("n_near"), F.min("leader").alias("leader"))
    )


def build_node_pairs(words: DataFrame) -> DataFrame:
    """Build the index of ``(id, prefix, suffix, is_gap, opens_run)`` rows for each word's gaps and cuts.

    Pairs with a node that is unique to one word cannot match, so most are pruned. Deleting any letter of a
    run such as "ll" gives the same word, so only the run's first gap (``opens_run``) counts as a deletion.
    """
    prefix_paths = compute_trie_paths(
        words.select("id", col("word").alias("key"))
    ).toDF("id", "beginnings")
    suffix_paths = compute_trie_paths(
        words.select("id", reverse("word").alias("key"))
    ).toDF("id", "endings")
    length = col("length")

    def build_pairs(gap_size: int, chars: Column) -> Column:
        def build_entry(position: Column) -> Column:
            is_run_start = (
                ~chars[position].eqNullSafe(get(chars, position - 1))
                if gap_size
                else lit(False)
            )
            return struct(
                col("beginnings")[position].alias("prefix"),
                col("endings")[length - gap_size - position].alias("suffix"),
                lit(gap_size > 0).alias("is_gap"),
                is_run_start.alias("opens_run"),
            )

        num_positions = length - gap_size + 1
        start = greatest(num_positions - size("endings"), lit(0))
        end = least(size("beginnings"), num_positions)
        return transform(array_range(start, end), build_entry)

    gaps_and_cuts = let(
        split("word", ""),
        lambda chars: concat(build_pairs(1, chars), build_pairs(0, chars)),
    )
    return (
        words.select("id", "word", F.length("word").alias("length"))
        .join(prefix_paths, "id")
        .join(suffix_paths, "id")
        .where(size("beginnings") + size("endings") > length)
        .select("id", inline(gaps_and_cuts))
    )
