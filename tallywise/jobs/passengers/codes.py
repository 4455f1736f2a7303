"""Categorical encoding of passenger string columns, from binary (`sex`) to high-cardinality (`ticket`)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallywise.operators.dictionary import LevelDictionary
from tallywise.sources.readers import Source, read_table
from tallywise.sources.tables import PASSENGERS
from tallywise.sources.writers import export_parquet


def passenger_level_codes(
    spark: SparkSession,
    source: Source,
    *,
    columns: Sequence[str] = ("sex", "ticket", "cabin", "embarked"),
    flag_first: bool = False,
    flag_null: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Return the label code and one-hot index for each passenger and column, with no limit on cardinality.

    If `output` is set, also write `encoded_passengers` (one row per passenger, with its active one-hot indices) and
    save `level_dictionary`, which can be loaded with `LevelDictionary.load` to encode new rows or decode existing ones.
    """
    passengers = read_table(spark, source, PASSENGERS)
    dictionary = LevelDictionary.fit(
        passengers, columns, flag_first=flag_first, flag_null=flag_null
    )
    if output:
        dictionary.save(f"{output}/level_dictionary")
        export_parquet(
            output, encoded_passengers=dictionary.encode(passengers, "passenger_id")
        )
    codes = dictionary.codes(passengers, "passenger_id")
    return codes.withColumn("flag_count", lit(dictionary.flag_count).cast("long"))
