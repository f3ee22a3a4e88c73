"""Helpers for building small synthetic corpora."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

TEXT_SCHEMA = "doc_id bigint, text string"

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """row key variant bucket node place size block digest entry segment first end leads uri
    slot offset toxicity licenses contamination""".split()


def random_text(seed: object, n_words: int, vocabulary: int = 5000) -> str:
    """Generate seeded random words. Texts from different seeds share no long passage."""
    rng = random.Random(str(seed))
    return " ".join(
        f"w{rng.randrange(vocabulary)}{rng.choice(['', 'é', 'ungen'])}"
        for _ in range(n_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' own. An operator must neither read nor fail on them."""
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})
