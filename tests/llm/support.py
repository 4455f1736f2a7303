"""Helpers for testing with small synthetic corpora."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallywise.llm.parcels import PartitionSizing
from tallywise.plans.bounded import local_table

# Small enough that a test corpus spans many blocks and shards.
TINY_SIZING = PartitionSizing(block_bytes=3000, shard_bytes=12000)
EDGE_CASE_TEXTS = [None, "", " \t\n", "x", "É é   😀\x00", "퟿�"]
CLASHING_COLUMNS = (
    "row",
    "score",
    "size",
    "text_hash",
    "findings",
    "shard",
    "node",
    "offset",
    "toxic",
    "odd.name",
)
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_corpus(spark: SparkSession, texts: list, ids: list | None = None) -> DataFrame:
    """Build a documents DataFrame with extra columns whose names collide with the operators' own columns."""
    df = local_table(
        spark,
        zip(range(len(texts)) if ids is None else ids, texts),
        "doc_id long, text string",
    )
    return df.select(
        "*", *(lit("extra").alias(name) for name in CLASHING_COLUMNS)
    ).coalesce(3)


def make_random_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def replace_random_words(
    text: str, n_edits: int, seed: int, choices: int = 10**9
) -> str:
    """Replace `n_edits` randomly chosen words in `text`."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"e{rng.randrange(choices)}"
    return " ".join(words)


def tokenise_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_ASCII_LOWERCASE_TABLE))


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written by the session's completed tasks."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
