"""Random forest classifier for passenger survival."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallywise.jobs.passengers.features import PassengerFeatures, engineer_features
from tallywise.operators.encoding import FeatureLayout, label_encode
from tallywise.operators.sampling import with_holdout
from tallywise.plans.bounded import with_totals
from tallywise.plans.staging import materialise
from tallywise.sources.readers import Source, read_table
from tallywise.sources.tables import PASSENGERS
from tallywise.sources.writers import export_csv
from tallywise.trees.learners import Forest
from tallywise.trees.model import TreeModel
from tallywise.trees.training import TreeTrainer

RAW_NUMERIC_COLUMNS = ("pclass", "age", "sib_sp", "parch", "fare")
RAW_CATEGORICAL_COLUMNS = ("sex", "embarked")


def survival_forest(
    spark: SparkSession,
    source: Source,
    *,
    trees: int = 100,
    holdout: float = 0.3,
    seed: int = 17,
    output: str | None = None,
) -> DataFrame:
    """Train a random forest on the engineered features and evaluate it on a holdout set.

    If `output` is set, also export `survival_feature_importance.csv` and `survival_accuracy.csv`. The latter
    compares the model with a baseline trained only on the raw columns of rows without nulls.
    """
    passengers = read_table(spark, source, PASSENGERS)
    features = engineer_features(passengers)
    model, predictions = _train(features, trees, holdout, seed)
    if output:
        _, raw_predictions = _train(
            _build_raw_features(passengers), trees, holdout, seed
        )
        predictions_by_feature_set = {"engineered": predictions, "raw": raw_predictions}
        engineered_accuracy, raw_accuracy = (
            _holdout_accuracy(df).select(lit(name).alias("features"), "*")
            for name, df in predictions_by_feature_set.items()
        )
        export_csv(
            output,
            survival_accuracy=engineered_accuracy.union(raw_accuracy),
            survival_feature_importance=model.ranked_features(features.layout.names),
        )
    return with_totals(predictions, _holdout_accuracy(predictions))


def survival_feature_importance(
    spark: SparkSession, source: Source, *, trees: int = 100
) -> DataFrame:
    """Rank the engineered features by gain-based importance in a random forest trained on all passengers."""
    features = engineer_features(read_table(spark, source, PASSENGERS))
    model = TreeTrainer(_examples(features), len(features.layout.names)).fit(
        _build_forest(trees), "survived"
    )
    return model.ranked_features(features.layout.names)


def _build_forest(trees: int) -> Forest:
    """Configure a forest with shallow trees, as the label is noisy. This also bounds model size for any input size."""
    return Forest(trees, max_depth=8, min_split=20)


def _build_raw_features(passengers: DataFrame) -> PassengerFeatures:
    """Build baseline features from rows without nulls, using label encoding because it supports any cardinality."""
    encoded_df = label_encode(passengers.dropna(), RAW_CATEGORICAL_COLUMNS)
    return PassengerFeatures(
        encoded_df, FeatureLayout([*RAW_NUMERIC_COLUMNS, *RAW_CATEGORICAL_COLUMNS], {})
    )


def _examples(features: PassengerFeatures) -> DataFrame:
    vector = features.layout.vector(null_as=0.0).alias("features")
    return materialise(
        features.rows.select(col("passenger_id").alias("id"), "survived", vector)
    )


def _train(
    features: PassengerFeatures, trees: int, holdout: float, seed: int
) -> tuple[TreeModel, DataFrame]:
    examples = with_holdout(_examples(features), "id", holdout, seed)
    model = TreeTrainer(
        examples.filter("NOT held_out"), len(features.layout.names)
    ).fit(_build_forest(trees), "survived")
    predictions = model.predict(examples).selectExpr(
        "id AS passenger_id",
        "survived",
        "held_out",
        "bigint(prediction > 0.5) AS predicted",
    )
    return model, materialise(predictions)


def _holdout_accuracy(predictions: DataFrame) -> DataFrame:
    return predictions.filter("held_out").selectExpr(
        "avg(int(predicted = survived)) AS holdout_accuracy"
    )
