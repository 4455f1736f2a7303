"""Revenue reports for in-game purchases."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, try_divide

from tallywise.functions.sqltext import literal, quote
from tallywise.sources.readers import Source, read_table
from tallywise.sources.tables import GAME_PURCHASES

DEVICES = ("android", "ios", "web")


def game_revenue_breakdown(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate purchases, revenue and mean price by country, by device, by price point and by (country, device)."""
    breakdown_expr = """stack(4,
        'country', country, '',
        'device', device, '',
        'price', string(price), '',
        'country_device', country, device) AS (breakdown, level_1, level_2)"""
    return (
        read_table(spark, source, GAME_PURCHASES)
        .groupBy("country", "device", "price")
        .count()
        .selectExpr("price", "count", breakdown_expr)
        .dropna(subset=["level_1", "level_2"])
        .groupBy("breakdown", "level_1", "level_2")
        .agg(
            expr("sum(count) AS purchases"),
            expr("sum(if(price IS NULL, 0, count)) AS priced"),
            expr("coalesce(sum(price * count), 0) AS revenue"),
        )
        .withColumn("mean_price", try_divide("revenue", "priced"))
    )


def game_price_pivot(
    spark: SparkSession, source: Source, *, devices: Sequence[str] = DEVICES
) -> DataFrame:
    """Pivot mean price to one row per country and one column per device, with a count of non-null device columns."""
    mean_aggs = (
        expr(f"avg(if(device = {literal(device)}, price, NULL))").alias(device)
        for device in devices
    )
    return (
        read_table(spark, source, GAME_PURCHASES)
        .filter("country IS NOT NULL AND price IS NOT NULL")
        .filter(col("device").isin(list(devices)))
        .groupBy("country")
        .agg(*mean_aggs)
        .withColumn(
            "devices",
            expr(" + ".join(f"int({quote(device)} IS NOT NULL)" for device in devices)),
        )
    )
