"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tallywise.functions.binning import bin_number
from tallywise.functions.dates import TimestampLike, elapsed_days, timestamp_literal
from tallywise.functions.money import round_to_cents
from tallywise.functions.sqltext import array_sql, literal, literals
from tallywise.jobs.retail.lines import AS_OF, aggregate_customer_totals
from tallywise.models.kmeans import fit_kmeans
from tallywise.operators.outliers import Fences
from tallywise.operators.quantiles import (
    bin_ranks,
    column_order_statistics,
    column_quantiles,
    order_statistics,
)
from tallywise.operators.ranking import with_row_numbers
from tallywise.operators.scaling import Scaler
from tallywise.plans.staging import materialise
from tallywise.sources.readers import Source, read_table
from tallywise.sources.tables import INVOICE_LINES
from tallywise.sources.writers import export_csv

RFM_COLUMNS = ("recency", "frequency", "monetary")
NUM_SCORES = 5

# Segment names: one row per recency score and one column per frequency score, both from 1 to 5.
SEGMENT_GRID = (
    ("hibernating", "hibernating", "at_risk", "at_risk", "cant_loose"),
    ("hibernating", "hibernating", "at_risk", "at_risk", "cant_loose"),
    (
        "about_to_sleep",
        "about_to_sleep",
        "need_attention",
        "loyal_customers",
        "loyal_customers",
    ),
    (
        "promising",
        "potential_loyalists",
        "potential_loyalists",
        "loyal_customers",
        "loyal_customers",
    ),
    (
        "new_customers",
        "potential_loyalists",
        "potential_loyalists",
        "champions",
        "champions",
    ),
)

SKETCH_ACCURACY = 2000
ID_QUANTILE_STEPS = 500
MIN_CUSTOMER_ID = -(2**63)


@dataclass(frozen=True)
class Quintiles:
    """Inclusive upper bounds of the four lower quintiles. Ties in frequency are broken by customer id."""

    recency: Sequence[float]
    frequency: Sequence[tuple[int, int]]
    monetary: Sequence[float]

    def score(self, metrics: DataFrame) -> DataFrame:
        """Add the three RFM scores (5 is best) and the segment. The monetary score does not affect the segment."""
        frequency_terms = (
            f" + int(frequency > {count} OR frequency = {count} AND customer_id > {literal(customer_id)})"
            for count, customer_id in self.frequency
        )
        scored = metrics.withColumns(
            {
                "recency_score": NUM_SCORES + 1 - bin_number("recency", self.recency),
                "frequency_score": expr("1" + "".join(frequency_terms)),
                "monetary_score": bin_number("monetary", self.monetary),
            }
        )
        segment = f"{array_sql(map(literals, SEGMENT_GRID))}[recency_score - 1][frequency_score - 1]"
        return scored.withColumn("segment", expr(segment))


def with_rfm_metrics(totals: DataFrame, as_of: TimestampLike) -> DataFrame:
    """Return customer totals with `recency` in days before `as_of` and the rounded amount as `monetary`."""
    recency = elapsed_days("last_purchase", timestamp_literal(as_of))
    metrics = totals.withColumns(
        {"recency": recency, "monetary": round_to_cents("amount")}
    )
    return metrics.select(
        "customer_id", "first_purchase", "last_purchase", *RFM_COLUMNS
    )


def compute_rfm_metrics(totals: DataFrame, as_of: TimestampLike) -> DataFrame:
    """Compute RFM metrics for customers with a positive total, materialised for reuse by the scoring passes."""
    return materialise(
        with_rfm_metrics(totals, as_of)
        .filter("monetary > 0")
        .select("customer_id", *RFM_COLUMNS)
    )


def exact_quintiles(metrics: DataFrame) -> Quintiles:
    """Compute exact quintiles from count-based order statistics, avoiding a global sort."""
    order_stats = column_order_statistics(
        metrics, RFM_COLUMNS, lambda num_customers: bin_ranks(num_customers, NUM_SCORES)
    )
    if not order_stats:
        return Quintiles([], [], [])
    ranks = bin_ranks(order_stats["frequency"].count, NUM_SCORES)
    recency, counts, monetary = (
        [order_stats[metric].at[rank] for rank in ranks] for metric in RFM_COLUMNS
    )
    # Map lower-frequency customers to the minimum id so they sort first and the tie-breaking id has the boundary's rank.
    ids_sql = array_sql(
        f"CASE WHEN frequency < {count:.0f} THEN {literal(MIN_CUSTOMER_ID)} WHEN frequency = {count:.0f} THEN customer_id END"
        for count in counts
    )
    candidates = metrics.selectExpr(f"posexplode({ids_sql}) AS (series, value)")
    boundary_ids = order_statistics(candidates, len(ranks), lambda i, _: [ranks[i]])
    return Quintiles(
        recency,
        [(int(counts[i]), boundary_ids[i].at[rank]) for i, rank in enumerate(ranks)],
        monetary,
    )


def approximate_quintiles(metrics: DataFrame) -> Quintiles:
    """Estimate quintiles in two passes of quantile sketches. Each boundary has a rank error under 0.3% of customers."""
    probabilities = [i / NUM_SCORES for i in range(1, NUM_SCORES)]
    percentile_exprs = (
        f"percentile_approx({metric}, {literals(probabilities)}, {SKETCH_ACCURACY})"
        for metric in RFM_COLUMNS
    )
    num_customers, recency, counts, monetary = metrics.selectExpr(
        "count(*)", *percentile_exprs
    ).first()
    if not num_customers:
        return Quintiles([], [], [])
    id_probabilities = literals(
        step / ID_QUANTILE_STEPS for step in range(ID_QUANTILE_STEPS + 1)
    )
    ties_df = (
        metrics.withColumn("cut", expr(f"explode({literals(set(counts))})"))
        .groupBy("cut")
        .agg(
            expr("count_if(frequency < cut) AS below"),
            expr("count_if(frequency = cut) AS tied"),
            expr(
                f"percentile_approx(if(frequency = cut, customer_id, NULL), {id_probabilities}, {SKETCH_ACCURACY}) AS ids"
            ),
        )
    )
    tie_stats = {row.cut: row for row in ties_df.collect()}
    frequency = []
    for probability, count in zip(probabilities, counts):
        tie_fraction = (
            probability * num_customers - tie_stats[count].below
        ) / tie_stats[count].tied
        frequency.append(
            (
                count,
                tie_stats[count].ids[
                    round(ID_QUANTILE_STEPS * min(max(tie_fraction, 0), 1))
                ],
            )
        )
    return Quintiles(recency, frequency, monetary)


def segment_customers(totals: DataFrame, as_of: TimestampLike) -> DataFrame:
    """Return the RFM metrics, exact scores and segment of each customer with a positive total."""
    metrics = compute_rfm_metrics(totals, as_of)
    return exact_quintiles(metrics).score(metrics)


def rfm_segments(
    spark: SparkSession,
    source: Source,
    *,
    as_of: TimestampLike = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Assign each customer to one of ten segments by purchase recency and frequency.

    With `output`, also exports the RFM metrics and the segment as `rfm_segments.csv`.
    """
    segments = segment_customers(
        aggregate_customer_totals(read_table(spark, source, INVOICE_LINES)), as_of
    )
    if output:
        export_csv(
            output, rfm_segments=segments.select("customer_id", *RFM_COLUMNS, "segment")
        )
    return segments


def rfm_scores_approx(
    spark: SparkSession, source: Source, *, as_of: TimestampLike = AS_OF
) -> DataFrame:
    """Compute RFM scores and segments from approximate quintiles, which take two passes regardless of table size."""
    metrics = compute_rfm_metrics(
        aggregate_customer_totals(read_table(spark, source, INVOICE_LINES)), as_of
    )
    return approximate_quintiles(metrics).score(metrics)


def rfm_segment_profile(
    spark: SparkSession,
    source: Source,
    *,
    as_of: TimestampLike = AS_OF,
    segment: str = "new_customers",
    output: str | None = None,
) -> DataFrame:
    """Return the customer count and mean RFM metrics of each segment.

    With `output`, also exports the ids of the customers in `segment` as `<segment>.csv`, for campaign targeting.
    """
    if not any(segment in row for row in SEGMENT_GRID):
        raise ValueError(f"There is no segment named {segment!r}.")
    segments = rfm_segments(spark, source, as_of=as_of)
    if output:
        export_csv(
            output,
            **{
                segment: segments.filter(col("segment") == segment).select(
                    "customer_id"
                )
            },
        )
    mean_exprs = (expr(f"avg({metric}) AS mean_{metric}") for metric in RFM_COLUMNS)
    return segments.groupBy("segment").agg(expr("count(*) AS customers"), *mean_exprs)


def customer_frequency_ranks(
    spark: SparkSession, source: Source, *, as_of: TimestampLike = AS_OF
) -> DataFrame:
    """Return each customer's segment with the frequency rank and two-digit RFM code it is derived from."""
    rfm_codes = rfm_segments(spark, source, as_of=as_of).selectExpr(
        "customer_id",
        "frequency",
        "concat(recency_score, frequency_score) AS rfm_code",
        "segment",
    )
    return with_row_numbers(rfm_codes, ["frequency", "customer_id"], "frequency_rank")


def customer_clusters(
    spark: SparkSession,
    source: Source,
    *,
    as_of: TimestampLike = AS_OF,
    clusters: int = 4,
) -> DataFrame:
    """Cluster customers by their RFM metrics with k-means, keeping the rule-based segment for comparison.

    Outliers are capped first, so that a few wholesalers do not compress the scaled range of all other customers.
    """
    customers = rfm_segments(spark, source, as_of=as_of).select(
        "customer_id", *RFM_COLUMNS, "segment"
    )
    quantiles = column_quantiles(customers, RFM_COLUMNS, [0, 0.01, 0.99, 1])
    if not quantiles:
        return customers.withColumn("cluster_no", lit(1))
    fences = Fences.from_quantiles(
        {metric: values[1:3] for metric, values in quantiles.items()}
    )
    scaler_params = {
        m: (low, min(high, fences.limits[m][1]) - low)
        for m, (low, *_, high) in quantiles.items()
    }
    scaler = Scaler.of(RFM_COLUMNS, scaler_params)
    feature_exprs = [
        f"least({scaler.scaled(m)}, {literal(1.0 if scaler_params[m][1] else 0.0)})"
        for m in RFM_COLUMNS
    ]
    (model,) = fit_kmeans(customers, feature_exprs, [clusters]).values()
    return customers.withColumn("cluster_no", model.cluster_no(feature_exprs))
