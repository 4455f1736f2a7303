"""Read house data from a single table or from separate training and test files."""

from pyspark.sql import DataFrame, SparkSession

from tallywise.sources.readers import Source, read_csv, read_table
from tallywise.sources.tables import HOUSES

KEY, LABEL = KEY_AND_LABEL = ("house_id", "sale_price")
NULL_TEXT = "NA"


def read_houses(
    spark: SparkSession, source: Source, test_files: str | None = None
) -> DataFrame:
    """Read all houses. If `test_files` (which have no price column) is set, `source` is the training CSV path."""
    if test_files is None:
        return read_table(spark, source, HOUSES)
    train_df = read_csv(spark, source, HOUSES, null_text=NULL_TEXT)
    test_df = read_csv(spark, test_files, HOUSES.without(LABEL), null_text=NULL_TEXT)
    return train_df.unionByName(test_df, allowMissingColumns=True)
