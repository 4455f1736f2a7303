"""Purchase and customer lifetime value (CLV) forecasts for repeat customers."""

from collections.abc import Sequence
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc, expr

from tallywise.functions.binning import bin_label
from tallywise.functions.dates import TimestampLike, elapsed_days, timestamp_literal
from tallywise.functions.sqltext import literals
from tallywise.jobs.retail.lines import AS_OF, filter_valid_sales
from tallywise.jobs.retail.rfm import rfm_segments
from tallywise.lifetime.purchases import fit_purchase_model
from tallywise.lifetime.spend import fit_spend_model
from tallywise.lifetime.value import with_lifetime_value
from tallywise.operators.outliers import Fences, fit_fences
from tallywise.operators.profile import describe_groups
from tallywise.operators.quantiles import quantile_edges
from tallywise.operators.ranking import top_rows_per_group
from tallywise.plans.bounded import local_table, with_totals
from tallywise.plans.staging import run_concurrently, materialise
from tallywise.sources.readers import Source, read_table
from tallywise.sources.tables import INVOICE_LINES
from tallywise.sources.writers import export_csv

VALUE_SEGMENTS = ("D", "C", "B", "A")


def lifetime_summary(
    spark: SparkSession,
    source: Source,
    *,
    as_of: TimestampLike = AS_OF,
    repeat_only: bool = False,
) -> DataFrame:
    """Summarise the purchase history of each customer with more than one invoice, as input to the CLV models.

    Quantity and price outliers are capped first. `frequency` counts all invoices, or with
    `repeat_only` those after the first.
    """
    lines = _read_purchases(spark, source)
    return _summarise_customers(
        _fit_outlier_caps(lines).cap(lines, upper_only=True), as_of, repeat_only
    )


def purchase_model_fit(
    spark: SparkSession,
    source: Source,
    *,
    as_of: TimestampLike = AS_OF,
    penalty: float = 0.001,
) -> DataFrame:
    """Fit the BG/NBD purchase and dropout model and return its parameters. Raises if the fit does not converge."""
    model = fit_purchase_model(_read_purchase_histories(spark, source, as_of), penalty)
    schema = (
        "customers long, r double, alpha double, a double, b double, objective double"
    )
    return local_table(spark, [astuple(model)] if model.customers else [], schema)


def spend_model_fit(
    spark: SparkSession,
    source: Source,
    *,
    as_of: TimestampLike = AS_OF,
    penalty: float = 0.01,
) -> DataFrame:
    """Fit the Gamma-Gamma order value model and return its parameters. Raises if the fit does not converge."""
    model = fit_spend_model(
        materialise(lifetime_summary(spark, source, as_of=as_of)), penalty
    )
    schema = "customers long, p double, q double, v double, objective double"
    return local_table(spark, [astuple(model)] if model.customers else [], schema)


def purchase_forecast_leaders(
    spark: SparkSession,
    source: Source,
    *,
    as_of: TimestampLike = AS_OF,
    weeks: Sequence[int] = (1, 4, 12),
    count: int = 10,
) -> DataFrame:
    """For each horizon, return the top customers by expected purchases and the total over all repeat customers."""
    histories = _read_purchase_histories(spark, source, as_of)
    expected = fit_purchase_model(histories).expected_purchases(weeks)
    forecasts = materialise(
        histories.select("customer_id", expected.alias("expected"))
    ).selectExpr("customer_id", "posexplode(expected) AS (horizon, expected_purchases)")
    totals = forecasts.groupBy("horizon").agg(
        expr("sum(expected_purchases) AS company_total")
    )
    top_customers = top_rows_per_group(
        forecasts, ["horizon"], [desc("expected_purchases"), "customer_id"], count
    )
    horizon_weeks = f"int({literals(weeks)}[horizon]) AS horizon_weeks"
    joined = top_customers.join(broadcast(totals), "horizon")
    return joined.selectExpr(
        horizon_weeks, "place", "customer_id", "expected_purchases", "company_total"
    )


def purchase_count_calibration(
    spark: SparkSession, source: Source, *, as_of: TimestampLike = AS_OF, top: int = 7
) -> DataFrame:
    """Compare observed and expected customer counts by number of purchases, to check the purchase model's fit."""
    histories = _read_purchase_histories(spark, source, as_of)
    return fit_purchase_model(histories).calibration(histories, top)


def lifetime_value_segments(
    spark: SparkSession,
    source: Source,
    *,
    as_of: TimestampLike = AS_OF,
    months: int = 3,
    discount_rate: float = 0.01,
    repeat_only: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Predict each repeat customer's purchases and CLV over the next `months`, and assign CLV quartiles D to A.

    With `output`, also exports `lifetime_value.csv` and `lifetime_value_by_segment.csv`.
    """
    summary = lifetime_summary(spark, source, as_of=as_of, repeat_only=repeat_only)
    clv_df = _predict_lifetime_values(summary, months, discount_rate)
    edges = quantile_edges(clv_df, ["clv"], len(VALUE_SEGMENTS))["clv"]
    segments = clv_df.withColumn("segment", bin_label("clv", edges, VALUE_SEGMENTS))
    if output:
        segment_stats = describe_groups(
            segments, ["segment"], clv_df.drop("customer_id").columns
        )
        export_csv(
            output, lifetime_value=segments, lifetime_value_by_segment=segment_stats
        )
    return segments


def lifetime_value_backtest(
    spark: SparkSession,
    source: Source,
    *,
    cut: TimestampLike = "2011-09-18",
    weeks: int = 12,
) -> DataFrame:
    """Compare each repeat customer's predicted and actual purchases and spend over the `weeks` starting at `cut`.

    The outlier caps and both models are fitted only on lines before the cutoff, and the job fails if a fit does not
    converge. The mean absolute errors are repeated on every row.
    """
    lines = _read_purchases(spark, source)
    cutoff = timestamp_literal(cut)
    train_df = lines.filter(col("invoice_date") < cutoff)
    holdout_df = lines.filter(
        (col("invoice_date") >= cutoff)
        & (elapsed_days(cutoff, "invoice_date") < 7 * weeks)
    )
    caps = _fit_outlier_caps(train_df)
    summary = materialise(
        _summarise_customers(caps.cap(train_df, upper_only=True), cut)
    )
    purchase_model, spend_model = run_concurrently(
        spark, lambda: fit_purchase_model(summary), lambda: fit_spend_model(summary)
    )
    actuals = (
        caps.cap(holdout_df, upper_only=True)
        .groupBy("customer_id")
        .agg(
            expr("count(DISTINCT invoice) AS actual_purchases"),
            expr("sum(quantity * price) AS actual_spend"),
        )
    )
    metrics = ("purchases", "spend")
    prefixes = ("predicted", "actual")
    comparison = materialise(
        summary.withColumn(
            "predicted_purchases", purchase_model.expected_purchases([weeks])[0]
        )
        .withColumn(
            "predicted_spend",
            col("predicted_purchases") * spend_model.expected_order_value(),
        )
        .join(actuals, "customer_id", "left")
        .fillna(0, ["actual_purchases", "actual_spend"])
        .select(
            "customer_id",
            "frequency",
            *(f"{prefix}_{name}" for name in metrics for prefix in prefixes),
        )
    )
    mae_exprs = (
        f"avg(abs(predicted_{name} - actual_{name})) AS {name}_mae" for name in metrics
    )
    return with_totals(comparison, comparison.selectExpr(*mae_exprs))


def value_by_rfm_segment(
    spark: SparkSession,
    source: Source,
    *,
    as_of: TimestampLike = AS_OF,
    months: int = 3,
    discount_rate: float = 0.01,
) -> DataFrame:
    """Aggregate predicted CLV by RFM segment. One-time buyers are included in `customers` but have no CLV."""
    segments, clv_df = run_concurrently(
        spark,
        lambda: rfm_segments(spark, source, as_of=as_of),
        lambda: _predict_lifetime_values(
            lifetime_summary(spark, source, as_of=as_of), months, discount_rate
        ),
    )
    return (
        segments.join(clv_df, "customer_id", "left")
        .groupBy("segment")
        .agg(
            expr("count(*) AS customers"),
            expr("count(clv) AS modelled"),
            expr("coalesce(sum(clv), 0) AS total_clv"),
            expr("avg(clv) AS mean_clv"),
            expr("coalesce(sum(purchases_3_months), 0) AS expected_purchases"),
        )
    )


def _read_purchases(spark: SparkSession, source: Source) -> DataFrame:
    return filter_valid_sales(read_table(spark, source, INVOICE_LINES)).filter(
        "quantity > 0 AND price > 0"
    )


def _fit_outlier_caps(lines: DataFrame) -> Fences:
    return fit_fences(lines, ["quantity", "price"], 0.01, 0.99)


def _summarise_customers(
    lines: DataFrame, as_of: TimestampLike, repeat_only: bool = False
) -> DataFrame:
    return (
        lines.groupBy("customer_id")
        .agg(
            expr("min(invoice_date) AS first"),
            expr("max(invoice_date) AS last"),
            expr("count(DISTINCT invoice) AS invoices"),
            expr("sum(quantity * price) AS amount"),
        )
        .filter("invoices > 1")
        .select(
            "customer_id",
            expr(f"invoices - {int(repeat_only)} AS frequency"),
            (elapsed_days("first", "last") / 7).alias("recency_weeks"),
            (elapsed_days("first", timestamp_literal(as_of)) / 7).alias("age_weeks"),
            expr("amount / invoices AS monetary"),
        )
    )


def _read_purchase_histories(
    spark: SparkSession, source: Source, as_of: TimestampLike
) -> DataFrame:
    """Return the customer summary without `monetary`.

    The purchase model ignores spend, so the outlier capping passes can be skipped.
    """
    return materialise(
        _summarise_customers(_read_purchases(spark, source), as_of).drop("monetary")
    )


def _predict_lifetime_values(
    summary: DataFrame, months: int, discount_rate: float
) -> DataFrame:
    summary = materialise(summary)
    models = run_concurrently(
        summary.sparkSession,
        lambda: fit_purchase_model(summary),
        lambda: fit_spend_model(summary),
    )
    return materialise(with_lifetime_value(summary, *models, months, discount_rate))
