"""Item-item similarity based on the Pearson correlation of user ratings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from tallywise.operators.correlation import DECIMALS, pearson
from tallywise.operators.ranking import top_rows_per_group
from tallywise.plans.skew import lookup_join, tiled_join
from tallywise.plans.staging import materialise


def similar_titles(
    matrix: DataFrame, titles: DataFrame, k: int, targets: Sequence[str] | None = None
) -> DataFrame:
    """Return the `k` most correlated titles for each title, or each one in `targets`, including the title itself.

    Only titles with a rater in common are paired. Pairs are partially aggregated in the task that
    generates them, and a user with very many ratings is spread across many tasks.
    """
    ratings_df = materialise(matrix.select("user_id", "title_id", "rating"))
    names_df = titles.select("title_id", "title")
    if targets is None:
        # Correlation is symmetric, so aggregate each pair once and then emit it in both directions.
        mirrored_sql = "array(struct(title_id, other_id), struct(other_id AS title_id, title_id AS other_id))"
        pairs_df = _correlate(ratings_df, ratings_df, "title_id <= other_id")
        pairs_df = pairs_df.selectExpr(
            f"inline(array_distinct({mirrored_sql}))", "shared_users", "correlation"
        )
    else:
        target_df = lookup_join(
            ratings_df,
            names_df.filter(col("title").isin(list(targets))).drop("title"),
            ["title_id"],
        )
        pairs_df = _correlate(target_df, ratings_df, "true")
    pairs_df = pairs_df.join(names_df, "title_id").join(
        names_df.toDF("other_id", "similar_title"), "other_id"
    )
    top_k_df = top_rows_per_group(
        pairs_df, ["title_id"], [desc("correlation"), "similar_title"], k
    )
    return top_k_df.select(
        "title", "place", "similar_title", "shared_users", "correlation"
    )


def _correlate(
    target_df: DataFrame, ratings_df: DataFrame, condition: str
) -> DataFrame:
    other_ratings_df = ratings_df.selectExpr(
        "user_id", "title_id AS other_id", "rating AS other_rating"
    )
    correlation = F.round(pearson("rating", "other_rating"), DECIMALS)
    return (
        tiled_join(target_df, other_ratings_df, ["user_id"])
        .filter(condition)
        .groupBy("title_id", "other_id")
        .agg(expr("count(*) AS shared_users"), correlation.alias("correlation"))
        .filter("correlation IS NOT NULL")
    )
