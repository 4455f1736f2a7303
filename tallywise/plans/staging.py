"""Checkpointing and caching of intermediate results that tolerates executor loss."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, GroupedData, SparkSession

MAX_CONCURRENT_JOBS = 8
TASK_ROWS = 1 << 20
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_staging_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="tallywise-")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new, unique path in the staging directory."""
    return f"{get_staging_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the staging directory, for results that several downstream steps read."""
    get_staging_dir(df.sparkSession)
    return df.checkpoint()


def materialise_and_free_shuffle(df: DataFrame) -> DataFrame:
    """Materialise `df` and have Spark delete its shuffle files immediately, not at the next garbage collection.

    This temporarily changes the session config, so do not use it in steps passed to `run_concurrently`.
    """
    with setting(df.sparkSession, SHUFFLE_CLEANUP, "true"):
        return materialise(df.select("*"))


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of a `with` block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` within a `with` block, for the passes of an iterative fit. Lost cache blocks are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Ensure at least one partition per core, for a scan or materialised table that is small but expensive per row."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= num_cores else df.repartition(num_cores)


def prepare_for_wide_scans(df: DataFrame) -> DataFrame:
    """Prepare a scan to be read repeatedly by projections of a hundred or more expressions.

    A table with too few files to use all cores is repartitioned and materialised once.
    """
    repartitioned_df = repartition_across_cores(df)
    return df if repartitioned_df is df else materialise(repartitioned_df)


def compute_partition_count(spark: SparkSession) -> int:
    """Return the partition count for a CPU-bound stage, which adaptive query execution would size by bytes."""
    return max(
        2 * spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def group_by_high_cardinality(df: DataFrame, rows: int, *keys: str) -> GroupedData:
    """Group by keys that are nearly unique among at most `rows` rows, with about `TASK_ROWS` rows per task.

    Map-side aggregation would save nothing for such keys, and would build a hash table as large as the input split.
    """
    n_tasks = max(
        df.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / TASK_ROWS)
    )
    return df.repartition(n_tasks, *keys).groupBy(*keys)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
