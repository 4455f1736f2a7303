"""Corpus table declarations and helpers for filtering documents by key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from tallywise.plans.bounded import byte_size
from tallywise.plans.skew import BROADCAST_BYTES
from tallywise.plans.staging import materialise_and_free_shuffle
from tallywise.sources.tables import declare_table

DOCUMENTS = declare_table("documents", "doc_id bigint, text string")
DESCRIBED_DOCUMENTS = declare_table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = declare_table("labels", "doc_id bigint, toxic int")
BENCHMARK = declare_table("benchmark", "item_id string, text string")
EMBEDDINGS = declare_table("embeddings", "vec_id bigint, embedding array<double>")
CONVERSATIONS = declare_table(
    "conversations", "conv_id bigint, turn bigint, role string, text string"
)


def text_hash() -> Column:
    """Hash the `text` column to distinguish rows whose `doc_id` is duplicated or null."""
    return xxhash64(col("text").cast("string"))


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select only `doc_id`, `text_hash` and `text`."""
    return documents.select(
        col("doc_id").cast("long"),
        text_hash().alias("text_hash"),
        col("text").cast("string"),
    )


def listed(documents: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Filter documents with a `left_semi` or `left_anti` join to `keys` on `doc_id` and `text_hash`.

    The keys are broadcast if they are small enough, which avoids shuffling the texts.
    """
    keys = materialise_and_free_shuffle(keys.select("doc_id", "text_hash").distinct())
    if byte_size(keys) <= BROADCAST_BYTES:
        keys = broadcast(keys)
    same_id = col("document.doc_id").eqNullSafe(col("listed.doc_id"))
    same_text = text_hash() == col("listed.text_hash")
    return documents.alias("document").join(
        keys.alias("listed"), same_id & same_text, how
    )
