"""Grouping of titles into bundles whose raters are compared in a single task.

Each user is shuffled to a bundle once, however many of its titles they rated, and gets one set of partial sums from it.
Titles that are often co-rated are therefore bundled together. Bundle assignment affects only performance, never scores.
"""

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, array_max, explode, expr, lit

from tallywise.operators.ranking import with_running_totals
from tallywise.plans.bounded import byte_size
from tallywise.plans.skew import TASK_BYTES
from tallywise.plans.staging import materialise, compute_partition_count
from tallywise.recommend.tiles import iter_bundle_neighbours

# Target bundle size, measured as the total number of films in the histories of its titles' raters.
BUNDLE_FILMS = 1 << 20
HOME_SHARE = 1 / 8


def assign_title_bundles(ratings_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Assign a `bundle` to each `title_id` in `ratings_df`, weighting raters by their row count in `history_df`.

    A user's `lead` is the title with the most ratings among those they rated. A title's `home` is the most-rated lead
    shared by at least `HOME_SHARE` of its ratings. Titles are grouped by home, with those that have none forming one
    group, and each group is packed into bundles in ascending order of rating count.
    """
    title_homes_df = (
        ratings_df.groupBy("user_id")
        .agg(expr("collect_list(struct(rating_rows, title_id)) AS titles"))
        .join(history_df.groupBy("user_id").count().hint("merge"), "user_id")
        .withColumn("lead", array_max("titles"))
        .selectExpr("inline(titles)", "lead", "count")
        .groupBy("rating_rows", "title_id", "lead")
        .agg(
            expr(f"count(*) >= {HOME_SHARE} * rating_rows AS is_shared"),
            expr("sum(count) AS films"),
        )
        .groupBy("rating_rows", "title_id")
        .agg(
            expr("xxhash64(max(lead) FILTER (WHERE is_shared)) AS home"),
            expr("sum(films) AS films"),
        )
    )
    cumulative_df = with_running_totals(
        materialise(title_homes_df), ["rating_rows", "title_id"], ["films"], ["home"]
    )
    return cumulative_df.selectExpr(
        "title_id", f"xxhash64(home, films_before DIV {BUNDLE_FILMS}) AS bundle"
    )


def explode_by_bundle(users_df: DataFrame, num_titles_sql: str) -> DataFrame:
    """Return one row per user and distinct `bundle` among the user's first N titles.

    N is given by the SQL expression `num_titles_sql`. The `bundles` array is truncated to that length.
    """
    return (
        users_df.withColumn("bundles", expr(f"slice(bundles, 1, {num_titles_sql})"))
        .withColumn("bundle", explode(array_distinct("bundles")))
        .withColumn("first_title", expr("titles[array_position(bundles, bundle) - 1]"))
    )


def apply_to_bundles(
    query_df: DataFrame,
    candidate_df: DataFrame,
    min_correlation: float,
    func: Callable[..., pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func` to each bundle's `iter_bundle_neighbours` results, with about `TASK_BYTES` of input per task."""

    def process_bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)).sort_by(
            [("first_title", "ascending"), ("user_id", "ascending")]
        )
        queries_and_candidates = table.filter(table["asks"]), table.filter(
            pc.invert(table["asks"])
        )
        for neighbours in iter_bundle_neighbours(
            *queries_and_candidates, min_correlation
        ):
            yield from func(*neighbours).to_batches()

    union_df = query_df.withColumn("asks", lit(True)).unionByName(
        candidate_df.withColumn("asks", lit(False)), True
    )
    n_tasks = max(
        compute_partition_count(union_df.sparkSession),
        math.ceil(byte_size(union_df) / TASK_BYTES),
    )
    return (
        union_df.repartition(n_tasks, "bundle")
        .groupBy("bundle")
        .applyInArrow(process_bundle, schema)
    )
