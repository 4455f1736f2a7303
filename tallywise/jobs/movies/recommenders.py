"""Movie recommendation jobs.

Ratings are read from `source`. Unless that is a data directory that also contains the movies table, pass the
table's location as `movies`. Similarity is computed on common titles: those with more than `common_above` rating rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tallywise.functions.sqltext import literal
from tallywise.operators.correlation import DECIMALS
from tallywise.operators.sampling import sample_rows
from tallywise.plans.bounded import local_table, with_totals
from tallywise.plans.skew import lookup_join, lookup_join_single_pass
from tallywise.plans.staging import materialise
from tallywise.recommend.items import similar_titles
from tallywise.recommend.matrix import (
    COMMON_TITLE_THRESHOLD,
    common_titles,
    build_rating_matrix,
    aggregate_ratings,
)
from tallywise.recommend.users import NeighbourhoodConfig
from tallywise.sources.readers import Source, read_table
from tallywise.sources.tables import MOVIE_RATINGS, MOVIES

SEED = 45


def common_title_ratings(
    spark: SparkSession,
    source: Source,
    *,
    movies: Source | None = None,
    common_above: int = COMMON_TITLE_THRESHOLD,
) -> DataFrame:
    """Return the sparse user-item matrix: each user's mean rating for each common title they rated."""
    movies_df, ratings_df = _read(spark, source, movies)
    return build_rating_matrix(
        movies_df,
        ratings_df,
        common_titles(movies_df, ratings_df, common_above),
        ["title"],
    )


def title_search(
    spark: SparkSession,
    source: Source,
    *,
    keyword: str = "Lantern",
    movies: Source | None = None,
    common_above: int = COMMON_TITLE_THRESHOLD,
) -> DataFrame:
    """Return the common titles that contain `keyword` as a literal, case-sensitive substring."""
    movies_df, ratings_df = _read(spark, source, movies)
    return common_titles(
        movies_df.filter(col("title").contains(keyword)), ratings_df, common_above
    ).drop("title_id")


def sample_raters(
    spark: SparkSession, source: Source, *, size: int = 100, seed: int = SEED
) -> DataFrame:
    """Return a reproducible uniform random sample of users, not weighted by rating count."""
    users_df = (
        read_table(spark, source, MOVIE_RATINGS)
        .groupBy("user_id")
        .agg(expr("count(*) AS rating_rows"))
    )
    return sample_rows(users_df, "user_id", size, seed).select(
        "draw_no", "user_id", "rating_rows"
    )


def similar_movies(
    spark: SparkSession,
    source: Source,
    *,
    titles: str | Sequence[str] | None = None,
    count: int = 10,
    movies: Source | None = None,
    common_above: int = COMMON_TITLE_THRESHOLD,
) -> DataFrame:
    """Return the top `count` common titles by rating correlation for each of `titles` (default: all)."""
    movies_df, ratings_df = _read(spark, source, movies)
    common_titles_df = materialise(common_titles(movies_df, ratings_df, common_above))
    target_titles = [titles] if isinstance(titles, str) else titles
    return similar_titles(
        build_rating_matrix(movies_df, ratings_df, common_titles_df),
        common_titles_df,
        count,
        target_titles,
    )


def similar_users(
    spark: SparkSession,
    source: Source,
    *,
    users: int | Sequence[int] | None = None,
    overlap: float = 0.6,
    min_shared: int = 2,
    min_correlation: float = 0.65,
    movies: Source | None = None,
    common_above: int = COMMON_TITLE_THRESHOLD,
) -> DataFrame:
    """Find neighbours for each of `users` (default: all) by common-title overlap and rating correlation."""
    matrix = _build_rating_matrix(*_read(spark, source, movies), common_above)
    return NeighbourhoodConfig(overlap, min_correlation, min_shared).neighbours(
        matrix, _build_user_ids_df(spark, users)
    )


def user_recommendations(
    spark: SparkSession,
    source: Source,
    *,
    users: int | Sequence[int] | None = None,
    random_users: int | None = None,
    seed: int = SEED,
    overlap: float = 0.6,
    min_shared: int = 2,
    min_correlation: float = 0.65,
    min_score: float = 3.5,
    exclude_seen: bool = False,
    movies: Source | None = None,
    common_above: int = COMMON_TITLE_THRESHOLD,
) -> DataFrame:
    """Recommend movies rated highly by each user's neighbours, for `users`, a sample of `random_users`, or all users.

    A movie's score is the mean of correlation times rating over the neighbours' ratings of that movie.
    """
    if users is not None and random_users is not None:
        raise ValueError("Give either users or random_users.")
    movies_df, ratings_df = _read(spark, source, movies)
    matrix = _build_rating_matrix(movies_df, ratings_df, common_above)
    targets_df = _build_user_ids_df(spark, users)
    if random_users is not None:
        targets_df = materialise(
            sample_rows(
                matrix.select("user_id").distinct(), "user_id", random_users, seed
            )
        )
    scored_df = NeighbourhoodConfig(overlap, min_correlation, min_shared).scores(
        matrix, ratings_df, min_score, targets_df
    )
    if exclude_seen:
        scored_df = scored_df.join(
            ratings_df.select("user_id", "movie_id").distinct(),
            ["user_id", "movie_id"],
            "left_anti",
        )
    recommendations_df = lookup_join_single_pass(
        scored_df, movies_df.select("movie_id", "title"), ["movie_id"]
    )
    return recommendations_df.select("user_id", "movie_id", "title", "ratings", "score")


def recommender_backtest(
    spark: SparkSession,
    source: Source,
    *,
    seed: int = SEED,
    overlap: float = 0.6,
    min_correlation: float = 0.65,
    min_score: float = 3.5,
    movies: Source | None = None,
    common_above: int = COMMON_TITLE_THRESHOLD,
) -> DataFrame:
    """Evaluate `user_recommendations` by holding out one random movie per user with at least two rated movies.

    All holdouts are removed at once, and common titles are still computed from the full table. Every row includes
    `hit_rate`, the fraction of holdouts that are recommended, and `score_mae`, the mean absolute error of those scored.
    """
    movies_df, ratings_df = _read(spark, source, movies)
    sample_hash_sql = f"xxhash64({literal(seed)}, user_id, movie_id)"
    holdout_df = materialise(
        lookup_join(
            aggregate_ratings(ratings_df), movies_df.select("movie_id"), ["movie_id"]
        )
        .groupBy("user_id")
        .agg(
            F.count("*").alias("films"),
            expr(
                f"min(struct({sample_hash_sql}, movie_id, total / count AS rating)) AS drawn"
            ),
        )
        .filter("films >= 2")
        .selectExpr("user_id", "drawn.movie_id", "drawn.rating AS actual_rating")
    )
    train_df = ratings_df.join(holdout_df, ["user_id", "movie_id"], "left_anti")
    matrix = build_rating_matrix(
        movies_df, train_df, common_titles(movies_df, ratings_df, common_above)
    )
    scored_df = NeighbourhoodConfig(overlap, min_correlation).scores_of(
        matrix, train_df, holdout_df
    )
    is_recommended = expr(
        f"coalesce(round(score, {DECIMALS}) > {literal(min_score)}, false)"
    )
    results_df = materialise(scored_df.withColumn("recommended", is_recommended))
    metrics_df = results_df.selectExpr(
        "avg(int(recommended)) AS hit_rate",
        "avg(abs(score - actual_rating)) AS score_mae",
    )
    return with_totals(results_df, metrics_df)


def _read(
    spark: SparkSession, source: Source, movies: Source | None
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, source if movies is None else movies, MOVIES), read_table(
        spark, source, MOVIE_RATINGS
    )


def _build_rating_matrix(
    movies_df: DataFrame, ratings_df: DataFrame, common_above: int
) -> DataFrame:
    return build_rating_matrix(
        movies_df, ratings_df, common_titles(movies_df, ratings_df, common_above)
    )


def _build_user_ids_df(
    spark: SparkSession, users: int | Sequence[int] | None
) -> DataFrame | None:
    if users is None:
        return None
    return local_table(
        spark,
        [(user_id,) for user_id in ([users] if isinstance(users, int) else users)],
        "user_id long",
    )
