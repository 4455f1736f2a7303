"""Rule-based personas for estimating a new customer's spend before their first purchase."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallywise.functions.binning import bin_label, bounded_bin_label, equal_width_edges
from tallywise.functions.text import uppercase_key
from tallywise.operators.checks import require_unique
from tallywise.operators.profile import describe_groups
from tallywise.operators.quantiles import column_quantiles
from tallywise.plans.staging import materialise
from tallywise.sources.readers import Source, read_table
from tallywise.sources.tables import GAME_PURCHASES
from tallywise.sources.writers import export_csv

ATTRIBUTES = ("country", "device", "sex", "age")
# Age bins exclude their lower edge and include their upper edge. The last bin has no upper bound.
AGE_EDGES = (0, 18, 23, 30, 40)
SEGMENTS = ("D", "C", "B", "A")
PRICE_BANDS = ("low", "middle", "high")


@dataclass(frozen=True)
class PersonaModel:
    """The persona lookup `table` and the maximum observed age (`oldest`), which is used to label the last age bin."""

    table: DataFrame
    oldest: int

    def classify(self, customers: DataFrame) -> DataFrame:
        """Add `persona`, `segment` and `expected_price`; the last two are null for an unknown persona."""
        lookup = self.table.selectExpr(
            "persona", "segment", "mean_price AS expected_price"
        )
        joined = customers.withColumn("persona", persona(self.oldest)).join(
            lookup, "persona", "left"
        )
        return joined.select(*customers.columns, *lookup.columns)


def persona(max_age: int) -> Column:
    """Build a persona key such as FRA_IOS_FEMALE_31_40; null if an attribute is missing or the age is below 1."""
    age_labels = [
        f"{low + 1 if low else 0}_{high}"
        for low, high in zip(AGE_EDGES, [*AGE_EDGES[1:], max_age])
    ]
    return uppercase_key(
        [
            *ATTRIBUTES[:-1],
            bounded_bin_label("age", [*AGE_EDGES, float("inf")], age_labels),
        ]
    )


def attribute_means(purchases: DataFrame) -> DataFrame:
    """Return the number of `purchases` and the mean `price` for each distinct combination of attributes."""
    grouped = purchases.dropna(subset=list(ATTRIBUTES)).groupBy(*ATTRIBUTES)
    return materialise(
        grouped.agg(expr("count(*) AS purchases"), expr("avg(price) AS price"))
    )


def build_personas(means: DataFrame) -> PersonaModel:
    """Build personas from the output of `attribute_means`. Each distinct age has equal weight within its persona."""
    valid_means = means.filter("price IS NOT NULL AND age >= 1")
    max_age = valid_means.agg(F.max("age")).first()[0] or 0
    grouped = valid_means.groupBy(persona(max_age).alias("persona"))
    personas = materialise(grouped.agg(expr("round(avg(price), 9) AS mean_price")))
    price_quantiles = column_quantiles(
        personas, ["mean_price"], [0, 0.25, 0.5, 0.75, 1]
    )
    min_price, *quartiles, max_price = price_quantiles.get("mean_price", [0.0] * 5)
    # Round the edges so that a price exactly on an edge stays in the lower band.
    band_edges = [
        round(edge, 11)
        for edge in equal_width_edges(min_price, max_price, len(PRICE_BANDS))
    ]
    label_cols = {
        "segment": bin_label("mean_price", quartiles, SEGMENTS),
        "price_band": bin_label("mean_price", band_edges, PRICE_BANDS),
    }
    return PersonaModel(personas.withColumns(label_cols), max_age)


def persona_segments(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Build personas by country, device, sex and age bin, and bin their mean price by quartile and by equal width.

    If `output` is set, also export `personas.csv`, `personas_by_segment.csv` and `personas_by_band.csv`.
    """
    personas = build_personas(
        attribute_means(read_table(spark, source, GAME_PURCHASES))
    ).table
    require_unique(personas, "persona")
    if output:
        export_csv(
            output,
            personas=personas,
            personas_by_segment=describe_groups(personas, ["segment"], ["mean_price"]),
            personas_by_band=describe_groups(personas, ["price_band"], ["mean_price"]),
        )
    return personas


def persona_lookup(
    spark: SparkSession, source: Source, *, newcomers: Source | None = None
) -> DataFrame:
    """Look up the persona, segment and expected price for each combination of attributes in `newcomers`.

    If `newcomers` is omitted, the existing customers in `source` are used.
    """
    means = attribute_means(read_table(spark, source, GAME_PURCHASES))
    if newcomers is None:
        customer_groups = means.selectExpr(*ATTRIBUTES, "purchases AS newcomers")
    else:
        new_customers = read_table(
            spark, newcomers, GAME_PURCHASES.without("price")
        ).dropna()
        customer_groups = new_customers.groupBy(*ATTRIBUTES).agg(
            expr("count(*) AS newcomers")
        )
    return build_personas(means).classify(customer_groups)
