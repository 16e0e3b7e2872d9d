"""Helpers for building small synthetic test corpora."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

# Column names the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "doc_key row digest size block group shard start end count text_id words position offset "
    "sentence code segment rank score record_id payload"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r ",
    "one",
    "  two  words ",
    "naïve café, 東京 🙂 ΟΔΟΣ İstanbul é  no break ﬁ ① ▁x",
    "nul\x00inside � \x1c\x85",
    "x" * 5000,
]


def generate_text(seed: int, words: int, vocab_size: int = 5000) -> str:
    """Generate a text with the given number of random words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(words))


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def create_corpus(spark: SparkSession, rows) -> DataFrame:
    """Create a three-partition DataFrame from ``(doc_id, text)`` rows, plus conflicting columns."""
    return with_conflicting_columns(
        table(spark, rows, "doc_id bigint, text string").repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )
