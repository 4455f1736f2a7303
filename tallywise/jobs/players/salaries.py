"""Salary prediction from the leading principal components of correlated player statistics."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from tallywise.functions.sqltext import double_array_sql
from tallywise.models.linear import MIN_VALIDATION_ROWS, cross_validate_linear
from tallywise.models.pca import fit_pca
from tallywise.operators.encoding import label_encode
from tallywise.operators.sampling import consecutive_folds
from tallywise.plans.bounded import local_table
from tallywise.plans.staging import run_concurrently, materialise
from tallywise.sources.readers import Source, read_table
from tallywise.sources.tables import PLAYERS
from tallywise.trees.learners import Forest
from tallywise.trees.training import TreeTrainer, best_learner

LEAGUE_COLUMNS = ("league", "division", "new_league")
STAT_COLUMNS = PLAYERS.without("player_id", "salary", *LEAGUE_COLUMNS).columns
COMPONENTS = ("pc1", "pc2", "pc3")
FEATURES = (*COMPONENTS, *LEAGUE_COLUMNS)
NUM_FOLDS = 5
TREE_BINS = 2048


def build_salary_training_data(players: DataFrame) -> DataFrame:
    """Return PCA scores, label-encoded league columns and salary for players with no missing statistics or salary."""
    pca, encoded = run_concurrently(
        players.sparkSession,
        lambda: fit_pca(players, STAT_COLUMNS),
        lambda: label_encode(players, LEAGUE_COLUMNS),
    )
    projected = encoded.dropna(subset=[*STAT_COLUMNS, "salary"]).withColumns(
        pca.scores(len(COMPONENTS))
    )
    return projected.select("player_id", *FEATURES, "salary")


def player_pca_variance(spark: SparkSession, source: Source) -> DataFrame:
    """Return the explained variance ratio of each principal component of the standardised statistics."""
    variance_ratios = fit_pca(read_table(spark, source, PLAYERS), STAT_COLUMNS).shares()
    return local_table(
        spark,
        variance_ratios,
        "component_no int, variance_share double, cumulative_share double",
    )


def player_pca_regression(spark: SparkSession, source: Source) -> DataFrame:
    """Return the cross-validated error of linear regression on three principal components and the league columns."""
    training_df = build_salary_training_data(read_table(spark, source, PLAYERS))
    return cross_validate_linear(
        training_df, "player_id", FEATURES, "salary", [NUM_FOLDS]
    ).drop("fold_count")


def player_tree_search(
    spark: SparkSession,
    source: Source,
    *,
    max_depths: Sequence[int] = tuple(range(1, 11)),
    min_splits: Sequence[int] = tuple(range(2, 20)),
    output: str | None = None,
) -> DataFrame:
    """Run a cross-validated grid search for a regression tree on three principal components and the league columns.

    With `output`, also refits with the best hyperparameters on all training data and saves the model as `salary_tree`.
    """
    training_df = build_salary_training_data(read_table(spark, source, PLAYERS))
    training_df = materialise(
        training_df.selectExpr(
            "player_id AS id", f"{double_array_sql(FEATURES)} AS features", "salary"
        )
    )
    folds = consecutive_folds(training_df, "id", [NUM_FOLDS])
    schema = (
        "max_depth int, min_split int, cv_r2 double, cv_rmse double, is_best boolean"
    )
    if folds.smallest_stratum < MIN_VALIDATION_ROWS:
        return local_table(spark, [], schema)
    trainer = TreeTrainer(
        training_df.withColumn("fold", folds.number(NUM_FOLDS)),
        len(FEATURES),
        TREE_BINS,
    )
    grid = [Forest.single_tree(*params) for params in product(max_depths, min_splits)]
    scores = trainer.cross_validate(grid, "salary", "fold", NUM_FOLDS)
    best = best_learner(grid, scores)
    if output:
        trainer.fit(best, "salary").save(f"{output}/salary_tree")
    rows = [
        (
            tree.max_depth,
            tree.min_split,
            scores[tree].r2,
            scores[tree].rmse,
            tree is best,
        )
        for tree in grid
    ]
    return local_table(spark, rows, schema)
