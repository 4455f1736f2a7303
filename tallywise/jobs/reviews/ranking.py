"""Product rating and review ranking jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, when

from tallywise.functions.dates import (
    TimestampLike,
    calendar_features,
    parse_strict_date,
)
from tallywise.functions.sqltext import linear_combination_sql
from tallywise.functions.votes import (
    vote_difference,
    vote_ratio,
    votes_valid,
    wilson_lower_bound,
)
from tallywise.operators.ranking import top_rows_per_group, with_running_totals
from tallywise.plans.staging import materialise
from tallywise.sources.readers import Source, read_table
from tallywise.sources.tables import PRODUCT_REVIEWS

# Weight of each review-age quartile within a product, newest first.
PERIOD_WEIGHTS = (0.28, 0.26, 0.24, 0.22)
VOTE_COLUMNS = ("helpful_yes", "total_vote")
VOTE_SCORES = ("vote_difference", "vote_ratio", "wilson_score")


def with_vote_scores(reviews: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Add `votes_valid` and three helpfulness scores, which are null where the vote counts are invalid."""
    scores = (
        vote_difference(*VOTE_COLUMNS),
        vote_ratio(*VOTE_COLUMNS),
        wilson_lower_bound(*VOTE_COLUMNS, confidence),
    )
    is_valid = votes_valid(*VOTE_COLUMNS)
    return reviews.withColumns(
        {"votes_valid": is_valid}
        | {n: when(is_valid, s) for n, s in zip(VOTE_SCORES, scores)}
    )


def top_reviews(
    spark: SparkSession, source: Source, *, count: int = 20, confidence: float = 0.95
) -> DataFrame:
    """Return the `count` most helpful reviews per product, ranked by the Wilson lower bound of their votes."""
    scored_df = with_vote_scores(
        read_table(spark, source, PRODUCT_REVIEWS), confidence
    ).filter("votes_valid")
    return top_rows_per_group(
        scored_df, ["product_id"], [desc("wilson_score"), "review_id"], count
    ).selectExpr(
        "product_id",
        "place",
        "review_id",
        "overall",
        "summary",
        "helpful_yes",
        "total_vote - helpful_yes AS helpful_no",
        *VOTE_SCORES,
    )


def product_time_weighted_rating(
    spark: SparkSession, source: Source, *, weights: Sequence[float] = PERIOD_WEIGHTS
) -> DataFrame:
    """Return each product's recency-weighted rating and its unweighted mean rating.

    Reviews are bucketed by per-product age quantiles into one period per weight, newest first.
    """
    daily_totals_df = (
        read_table(spark, source, PRODUCT_REVIEWS)
        .groupBy("product_id", "day_diff")
        .agg(
            expr("count(*) AS reviews"),
            expr("count(day_diff) AS dated"),
            expr("count(overall) AS rated"),
            expr("sum(overall) AS stars"),
        )
    )
    periods = range(1, len(weights) + 1)
    # A review's age exceeds a quantile if and only if all reviews up to that quantile's position are newer.
    period_offset_sql = "".join(
        f" + int(dated_before > (dated_total - 1) * {p} DIV {len(weights)})"
        for p in periods[:-1]
    )
    mean_exprs = (
        f"try_divide(sum(if(period = {p}, stars, 0)), sum(if(period = {p}, rated, 0))) AS mean_{p}"
        for p in periods
    )
    return (
        with_running_totals(
            materialise(daily_totals_df), ["day_diff"], ["dated"], ["product_id"]
        )
        .withColumn("period", expr(f"if(day_diff IS NULL, NULL, 1{period_offset_sql})"))
        .groupBy("product_id")
        .agg(
            *map(
                expr,
                [
                    "sum(reviews) AS reviews",
                    "try_divide(sum(stars), sum(rated)) AS mean_rating",
                    *mean_exprs,
                ],
            )
        )
        .withColumn(
            "weighted_rating",
            expr(
                linear_combination_sql(
                    0, weights, (f"mean_{period}" for period in periods)
                )
            ),
        )
    )


def review_date_features(
    spark: SparkSession, source: Source, *, as_of: TimestampLike = "2024-03-05"
) -> DataFrame:
    """Return each review's date and calendar features. Unparseable dates produce nulls instead of raising."""
    return (
        read_table(spark, source, PRODUCT_REVIEWS)
        .select("review_id", parse_strict_date("review_time").alias("review_date"))
        .withColumns(calendar_features("review_date", as_of))
        .withColumnsRenamed({"year": "review_year", "month": "review_month"})
    )
