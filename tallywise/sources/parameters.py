"""Save and load fitted parameters as JSON on any file system that Spark supports."""

import json

from pyspark.sql import SparkSession

from tallywise.plans.bounded import local_table
from tallywise.sources.writers import require_safe_to_overwrite


def save_parameters(spark: SparkSession, model_path: str, parameters: dict) -> None:
    """Write `parameters` to `<model_path>/parameters`, overwriting those of any previous fit."""
    json_df = local_table(spark, [(json.dumps(parameters),)], "value string")
    json_df.write.mode("overwrite").text(
        require_safe_to_overwrite(spark, f"{model_path}/parameters")
    )


def load_parameters(spark: SparkSession, model_path: str) -> dict:
    """Load the parameters written by `save_parameters`."""
    return json.loads(spark.read.text(f"{model_path}/parameters").first().value)
