"""Stateless streaming jobs that score each incoming row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallywise.jobs.patients.risk import RiskModel
from tallywise.jobs.reviews.ranking import VOTE_SCORES, with_vote_scores
from tallywise.sources.tables import PATIENTS, PRODUCT_REVIEWS
from tallywise.streaming.plumbing import Feed, get_table_path

REVIEW_SCORES_SCHEMA = (
    "review_id long, product_id string, votes_valid boolean, "
    "vote_difference long, vote_ratio double, wilson_score double"
)
RISK_SCORES_SCHEMA = (
    "patient_id long, scored boolean, probability double, predicted long"
)


def score_reviews(
    spark: SparkSession, feed: Feed, store: str, *, confidence: float = 0.95
) -> StreamingQuery:
    """Score the helpfulness of each incoming review."""
    scored_df = with_vote_scores(feed.read(spark, PRODUCT_REVIEWS), confidence)
    return feed.append(
        scored_df.select("review_id", "product_id", "votes_valid", *VOTE_SCORES), store
    )


def read_review_scores(spark: SparkSession, store: str) -> DataFrame:
    """Read the current output of `score_reviews`."""
    return spark.read.schema(REVIEW_SCORES_SCHEMA).parquet(get_table_path(store))


def score_patients(
    spark: SparkSession, feed: Feed, store: str, *, model: str
) -> StreamingQuery:
    """Score incoming patients with the risk model saved at `model`. Rows with missing features are flagged unscored."""
    scored_df = RiskModel.load(spark, model).score(feed.read(spark, PATIENTS))
    flagged_df = scored_df.selectExpr(
        "patient_id", "probability IS NOT NULL AS scored", "probability", "predicted"
    )
    return feed.append(flagged_df, store)


def read_risk_scores(spark: SparkSession, store: str) -> DataFrame:
    """Read the current output of `score_patients`."""
    return spark.read.schema(RISK_SCORES_SCHEMA).parquet(get_table_path(store))
