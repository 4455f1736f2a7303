"""The user-by-title rating matrix of frequently rated titles, used by both recommenders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallywise.plans.skew import lookup_join
from tallywise.plans.staging import group_by_high_cardinality

COMMON_TITLE_THRESHOLD = 1000


def common_titles(
    movies: DataFrame, ratings: DataFrame, threshold: int = COMMON_TITLE_THRESHOLD
) -> DataFrame:
    """Return titles with more than `threshold` rating rows across their movie ids, each with a numeric `title_id`."""
    return (
        movies.join(ratings.groupBy("movie_id").count(), "movie_id", "left")
        .groupBy("title")
        .agg(
            expr("min(movie_id) AS title_id"),
            expr("count(*) AS movie_ids"),
            expr("sum(count) AS rating_rows"),
        )
        .filter(col("rating_rows") > threshold)
    )


def aggregate_ratings(ratings: DataFrame, row_count: int | None = None) -> DataFrame:
    """Return the rating `total` and `count` per user and movie, so duplicate rows cannot skew a tiled join.

    `row_count` is used to size the tasks and is computed if omitted.
    """
    row_count = ratings.count() if row_count is None else row_count
    grouped = group_by_high_cardinality(
        ratings.dropna(subset=["rating"]), row_count, "user_id", "movie_id"
    )
    return grouped.agg(expr("sum(rating) AS total"), expr("count(*) AS count"))


def build_rating_matrix(
    movies: DataFrame,
    ratings: DataFrame,
    titles: DataFrame,
    columns: Sequence[str] = ("title_id", "rating_rows"),
) -> DataFrame:
    """Return the mean `rating` and number of `ratings`, grouped by user and the given `columns` of `titles`."""
    title_lookup = movies.join(titles, "title").select("movie_id", *columns)
    row_count = ratings.count()
    grouped = group_by_high_cardinality(
        lookup_join(aggregate_ratings(ratings, row_count), title_lookup, ["movie_id"]),
        row_count,
        "user_id",
        *columns
    )
    return grouped.agg(
        expr("sum(total) / sum(count) AS rating"), expr("sum(count) AS ratings")
    )
