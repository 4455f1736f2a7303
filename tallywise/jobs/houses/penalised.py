"""Gradient-boosted price models with L2-regularised leaves, trained on raw house records with missing values.

No capping or imputation is applied. Numeric columns are used as is, string columns are one-hot encoded, and
each split learns a default direction for missing values. A leaf penalty of k is equivalent to adding k rows
with zero residual to every leaf, so it shrinks small leaves the most.
"""

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, log1p

from tallywise.errors import DataCheckError
from tallywise.jobs.houses.inputs import KEY, KEY_AND_LABEL, LABEL, read_houses
from tallywise.jobs.houses.prices import LOG_LABEL
from tallywise.jobs.houses.selection import SEARCH_FOLDS
from tallywise.operators.census import collect_value_counts
from tallywise.operators.columns import numeric_columns
from tallywise.operators.encoding import FeatureLayout
from tallywise.operators.sampling import consecutive_folds
from tallywise.plans.bounded import local_table
from tallywise.plans.staging import materialise, prepare_for_wide_scans
from tallywise.sources.readers import Source
from tallywise.sources.writers import export_csv
from tallywise.trees.learners import Boosting
from tallywise.trees.model import TreeModel
from tallywise.trees.training import TreeTrainer, best_learner

BINS = 128
# String columns with more distinct values than this are rejected as IDs, since each value would become a feature.
MAX_DUMMY_COLUMNS = 10_000


class RawPriceFeatures:
    """Raw training features for the houses with a sale price, and one boosting configuration per leaf penalty."""

    def __init__(
        self,
        houses: DataFrame,
        rounds: int,
        learning_rate: float,
        max_depth: int,
        penalties: Sequence[int],
    ):
        self.houses = prepare_for_wide_scans(houses)
        self.settings = [
            Boosting(rounds, learning_rate, max_depth, leaf_penalty=p)
            for p in dict.fromkeys(penalties)
        ]
        train_df = self.houses.filter(f"{LABEL} > 0")
        value_counts = collect_value_counts(
            train_df,
            [name for name, dtype in houses.dtypes if dtype == "string"],
            MAX_DUMMY_COLUMNS,
        )
        if high_cardinality_cols := [
            column
            for column, counts in value_counts.items()
            if counts.distinct > MAX_DUMMY_COLUMNS
        ]:
            raise DataCheckError(
                f"Over {MAX_DUMMY_COLUMNS} different values stand in: {', '.join(high_cardinality_cols)}"
            )
        self.layout = FeatureLayout.one_hot(
            numeric_columns(houses, KEY_AND_LABEL), value_counts, drop_first=False
        )
        self.trainer = TreeTrainer(
            materialise(self._examples(train_df)),
            len(self.layout.names),
            BINS,
            fine_tails=True,
        )

    def choose(self) -> tuple[Boosting, DataFrame]:
        """Cross-validate on consecutive folds and return the configuration with the best mean R-squared and all scores."""
        folds = consecutive_folds(self.trainer.rows, "id", [SEARCH_FOLDS])
        if folds.smallest_stratum < SEARCH_FOLDS:
            raise DataCheckError(
                f"Cross-validation needs at least {SEARCH_FOLDS} priced houses."
            )
        scores = self.trainer.cross_validate(
            self.settings, LOG_LABEL, folds.number(SEARCH_FOLDS), SEARCH_FOLDS
        )
        best_config = best_learner(self.settings, scores)
        rows = [
            (float(config.leaf_penalty), scores[config].r2, config is best_config)
            for config in self.settings
        ]
        return best_config, local_table(
            self.houses.sparkSession,
            rows,
            "leaf_penalty double, cv_r2 double, is_best boolean",
        )

    def prices(self, config: Boosting, model: TreeModel) -> DataFrame:
        """Predict prices for the houses without a sale price."""
        predictions = model.predict(
            self._examples(self.houses.filter(f"{LABEL} IS NULL"))
        )
        prices = predictions.selectExpr(
            f"id AS {KEY}", "expm1(prediction) AS predicted_price"
        )
        return prices.withColumn("leaf_penalty", lit(config.leaf_penalty))

    def _examples(self, houses: DataFrame) -> DataFrame:
        return houses.select(KEY, log1p(LABEL), self.layout.vector()).toDF(
            "id", LOG_LABEL, "features"
        )


def house_penalised_boosting(
    spark: SparkSession,
    source: Source,
    *,
    rounds: int = 100,
    learning_rate: float = 0.1,
    max_depth: int = 3,
    leaf_penalties: Sequence[int] = (1, 3, 5),
    output: str | None = None,
) -> DataFrame:
    """Fit boosted trees on log price for each leaf penalty and return all nodes, with their missing-value directions.

    Node k has children 2k and 2k + 1. A house goes left if its `feature` is at most `threshold`, or is null and
    `missing_left` is true. Its prediction is the mean log price plus the `node_value` of each leaf it reaches.
    If `output` is set, also export each penalty's 3-fold cross-validation score to `leaf_penalty_scores.csv`, and the
    best model's predictions for houses without a sale price to `penalised_price_predictions.csv`.
    """
    features = RawPriceFeatures(
        read_houses(spark, source), rounds, learning_rate, max_depth, leaf_penalties
    )
    models = features.trainer.fit_boosted(features.settings, LOG_LABEL)
    if output:
        best_config, scores = features.choose()
        export_csv(
            output,
            leaf_penalty_scores=scores,
            penalised_price_predictions=features.prices(
                best_config, models[best_config]
            ),
        )
    node_dfs = (
        model.describe(features.layout.names).select(
            lit(config.leaf_penalty).alias("leaf_penalty"), "*"
        )
        for config, model in models.items()
    )
    column_renames = {"tree": "round_no", "rows": "house_count", "value": "node_value"}
    nodes = functools.reduce(DataFrame.union, node_dfs).filter("tree > 0")
    return nodes.withColumns(
        {name: col(name).cast("int") for name in ("tree", "node_no")}
    ).withColumnsRenamed(column_renames)


def house_penalised_predictions(
    spark: SparkSession,
    source: Source,
    *,
    rounds: int = 100,
    learning_rate: float = 0.1,
    max_depth: int = 3,
    leaf_penalties: Sequence[int] = (1, 3, 5),
) -> DataFrame:
    """Predict missing sale prices from raw features, using the leaf penalty selected by 3-fold cross-validation."""
    features = RawPriceFeatures(
        read_houses(spark, source), rounds, learning_rate, max_depth, leaf_penalties
    )
    best_config, _ = features.choose()
    return features.prices(best_config, features.trainer.fit(best_config, LOG_LABEL))
