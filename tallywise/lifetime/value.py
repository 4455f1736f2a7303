"""Customer lifetime value (CLV) from the fitted purchase and spend models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallywise.functions.sqltext import linear_combination_sql
from tallywise.lifetime.purchases import PurchaseModel
from tallywise.lifetime.spend import SpendModel

WEEKS_PER_MONTH = 4.345
FORECAST_WEEKS = {
    "purchases_1_week": 1,
    "purchases_1_month": 4,
    "purchases_3_months": 12,
}


def with_lifetime_value(
    summary: DataFrame,
    purchase_model: PurchaseModel,
    spend_model: SpendModel,
    months: int = 3,
    discount_rate: float = 0.01,
) -> DataFrame:
    """Add purchase forecasts, `expected_order_value` and `clv`, the discounted revenue of the coming months."""
    horizons = [WEEKS_PER_MONTH * month for month in range(months + 1)] + list(
        FORECAST_WEEKS.values()
    )
    discounted_purchases_sql = linear_combination_sql(
        0,
        [(1 + discount_rate) ** -month for month in range(1, months + 1)],
        [
            f"(_expected[{month}] - _expected[{month - 1}])"
            for month in range(1, months + 1)
        ],
    )
    return (
        summary.withColumn("_expected", purchase_model.expected_purchases(horizons))
        .withColumns(
            {
                name: col("_expected")[i]
                for i, name in enumerate(FORECAST_WEEKS, start=months + 1)
            }
        )
        .withColumn("expected_order_value", spend_model.expected_order_value())
        .withColumn("clv", expr(f"expected_order_value * ({discounted_purchases_sql})"))
        .drop("_expected")
    )
