"""Turn raw documents into packed training sequences: `spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER`.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir` is the data
directory, which also contains the `labels` and `benchmark` tables. All stages but the last preserve the input schema.
Rows with null or empty text, or a null id, pass through the filters, and empty input produces empty output.
Every stage processes a document in a single task, regardless of length, using up to 30 times its size in memory.
"""

import functools
import sys
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from tallywise.llm.decontamination import drop_contaminated
from tallywise.llm.jaccard import drop_near_duplicates
from tallywise.llm.packing import pack_pieces
from tallywise.llm.queries import training_labels
from tallywise.llm.secrets import redact_secrets
from tallywise.llm.tables import BENCHMARK
from tallywise.llm.tokens import tokenise_into_pieces
from tallywise.llm.toxicity import drop_toxic, fit_toxicity
from tallywise.llm.words import ARROW_BATCH_BYTES
from tallywise.plans.staging import new_scratch_path, setting, get_staging_dir
from tallywise.session import build_session
from tallywise.sources.readers import read_table

# Arrow batches are copied several times off-heap, so Spark's 64 MB default is too large for a 3 GB executor.
BATCH_BYTES = "3800k"

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """Decorate a stage to limit the Arrow batch size, unless the session already sets a limit.

    Results are lazy, so the limit is set on a cloned session that owns the result. The caller's config is unchanged.
    """

    @functools.wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        if spark.conf.get(ARROW_BATCH_BYTES, None) is not None:
            return stage(spark, docs, sf_dir)
        docs = _copy_to_new_session(spark, docs)
        docs.sparkSession.conf.set(ARROW_BATCH_BYTES, BATCH_BYTES)
        return stage(docs.sparkSession, docs, sf_dir)

    return wrapper


def _copy_to_new_session(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Return `docs` bound to a new session with the same config and staging directory as `spark`."""
    get_staging_dir(spark)
    new_session = spark.newSession()
    view_name = f"docs_{uuid.uuid4().hex}"
    for key, value in spark.conf.getAll.items():
        if new_session.conf.isModifiable(key):
            new_session.conf.set(key, value)
    docs.createGlobalTempView(view_name)
    try:
        return new_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        new_session.catalog.dropGlobalTempView(view_name)


@in_small_batches
def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the training labels and drop the documents it flags."""
    return drop_toxic(docs, fit_toxicity(docs, training_labels(spark, sf_dir)))


@in_small_batches
def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each cluster. Identical rows are kept once."""
    return drop_near_duplicates(docs)


@in_small_batches
def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, BENCHMARK))


@in_small_batches
def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials. No documents are dropped, and those without credentials are unchanged."""
    return redact_secrets(docs)


@in_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids, their checksum and its position in a 2048-token sequence."""
    return pack_pieces(tokenise_into_pieces(docs).withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising each stage's output in the staging directory for the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    with setting(
        spark, ARROW_BATCH_BYTES, spark.conf.get(ARROW_BATCH_BYTES, BATCH_BYTES)
    ):
        for name, stage in STAGES:
            path = new_scratch_path(spark, name)
            stage(spark, docs, sf_dir).write.parquet(path)
            docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session(), sys.argv[1]).write.parquet(sys.argv[2])
