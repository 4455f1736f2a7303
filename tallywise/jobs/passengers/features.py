"""Feature engineering pipeline that turns raw passenger records into model-ready features."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, length

from tallywise.functions.text import (
    TITLE_PATTERN,
    first_match,
    prefix_token_count,
    word_count,
)
from tallywise.operators.census import find_low_cardinality, collect_value_counts
from tallywise.operators.columns import (
    numeric_columns,
    string_columns,
    with_expressions,
)
from tallywise.operators.encoding import (
    FeatureLayout,
    LabelEncoder,
    RareEncoder,
    cardinality_limit_for,
    near_constant_features,
)
from tallywise.operators.imputation import Imputer, fill_by_group
from tallywise.operators.outliers import fit_fences
from tallywise.operators.profile import MAX_ONE_HOT_LEVELS, find_continuous
from tallywise.operators.scaling import fit_standard_scaler
from tallywise.plans.staging import (
    run_concurrently,
    materialise,
    repartition_across_cores,
)
from tallywise.sources.readers import Source, read_table
from tallywise.sources.tables import PASSENGERS
from tallywise.sources.writers import export_csv, export_parquet

KEY_AND_LABEL = ("passenger_id", "survived")
FREE_TEXT_COLUMNS = ("full_name", "ticket", "cabin")
RARE_LEVEL_THRESHOLD = 0.01

FAMILY_FEATURES = {
    "family_size": "sib_sp + parch + 1",
    "is_alone": "CASE WHEN sib_sp + parch = 0 THEN 'YES' WHEN sib_sp + parch > 0 THEN 'NO' END",
}
# Age-dependent features and their bin edges. These are recomputed after age is imputed.
AGE_FEATURES = {
    "age_pclass": "age * pclass",
    "age_cat": "CASE WHEN age < 18 THEN 'young' WHEN age < 56 THEN 'mature' WHEN age >= 56 THEN 'senior' END",
    "sex_cat": """CASE WHEN age <= 21 THEN 'young' WHEN age < 50 THEN 'mature' WHEN age >= 50 THEN 'senior' END
        || if(sex IN ('male', 'female'), sex, NULL)""",
}


@dataclass(frozen=True)
class PassengerFeatures:
    """Preprocessed `rows` and the `layout` that maps their columns to features."""

    rows: DataFrame
    layout: FeatureLayout


def with_derived_features(passengers: DataFrame) -> DataFrame:
    """Add row-level features derived from each passenger's cabin, name, family and age."""
    text_features_df = passengers.withColumns(
        {
            "has_cabin": expr("int(cabin IS NOT NULL)"),
            "name_length": length("full_name"),
            "name_words": word_count("full_name"),
            "name_dr": prefix_token_count("full_name", "Dr"),
            "title": first_match("full_name", TITLE_PATTERN),
        }
    )
    return with_expressions(text_features_df, FAMILY_FEATURES | AGE_FEATURES)


def engineer_features(passengers: DataFrame) -> PassengerFeatures:
    """Derive features, cap outliers, impute missing values, encode categoricals and standardise."""
    derived_df = materialise(
        with_derived_features(repartition_across_cores(passengers)).drop(
            *FREE_TEXT_COLUMNS
        )
    )
    numeric_cols = numeric_columns(derived_df, KEY_AND_LABEL)
    continuous_cols, fences = run_concurrently(
        passengers.sparkSession,
        lambda: find_continuous(derived_df, numeric_cols),
        lambda: fit_fences(derived_df, numeric_cols),
    )
    fences = fences.only(continuous_cols)
    capped_df = fences.cap(derived_df)
    _, imputed_df = run_concurrently(
        passengers.sparkSession,
        lambda: fences.require_inside(capped_df),
        lambda: fill_by_group(capped_df, "age", ["title"], "median"),
    )
    return _encode_features(with_expressions(imputed_df, AGE_FEATURES), numeric_cols)


def passenger_derived_features(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Return indicator, text, title, binned and interaction features for each passenger.

    If `output` is set, also export survival rate and age statistics by title as `titles.csv`.
    """
    derived_df = with_derived_features(read_table(spark, source, PASSENGERS))
    if output:
        by_title = derived_df.dropna(subset=["title"]).groupBy("title")
        agg_exprs = (
            "avg(survived) AS survival_rate",
            "count(age) AS ages",
            "avg(age) AS mean_age",
        )
        export_csv(output, titles=by_title.agg(*map(expr, agg_exprs)))
    return derived_df.drop(*PASSENGERS.without("passenger_id").columns)


def passenger_feature_table(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Return model-ready features in long format, with one row per passenger and feature.

    If `output` is set, also write the wide table `passenger_features`, with one row per passenger and its label.
    """
    features = engineer_features(read_table(spark, source, PASSENGERS))
    if output:
        export_parquet(
            output,
            passenger_features=features.layout.wide(features.rows, KEY_AND_LABEL),
        )
    return features.layout.long(features.rows, ["passenger_id"])


def near_constant_flags(
    spark: SparkSession, source: Source, *, share: float = RARE_LEVEL_THRESHOLD
) -> DataFrame:
    """Find binary features with near-zero variance, which are uninformative for a model."""
    near_constant_df = near_constant_features(
        passenger_feature_table(spark, source), share
    )
    return near_constant_df.withColumnRenamed("rows", "passenger_count")


def _encode_features(df: DataFrame, numeric_cols: list[str]) -> PassengerFeatures:
    """Mode-impute strings, label-encode binary columns, group rare levels, one-hot encode and standardise.

    Value counts are collected once and reused, because each step's effect on them is known.
    """
    string_counts, low_cardinality, scaler = run_concurrently(
        df.sparkSession,
        lambda: collect_value_counts(
            df, string_columns(df), cardinality_limit_for(RARE_LEVEL_THRESHOLD)
        ),
        lambda: find_low_cardinality(df, numeric_cols, MAX_ONE_HOT_LEVELS),
        lambda: fit_standard_scaler(df, numeric_cols),
    )
    imputer = Imputer.from_modes(string_counts, MAX_ONE_HOT_LEVELS)
    string_counts = imputer.census_after(string_counts)
    label_encoder = LabelEncoder(
        {
            column: levels.values
            for column, levels in string_counts.items()
            if levels.distinct == 2
        }
    )
    rare_encoder = RareEncoder.from_census(
        {
            c: levels
            for c, levels in string_counts.items()
            if c not in label_encoder.levels
        },
        RARE_LEVEL_THRESHOLD,
    )
    one_hot_levels = {
        column: levels
        for column, levels in low_cardinality.items()
        if levels.distinct > 2
    }
    one_hot_levels |= {
        column: rare_encoder.levels_after(column, string_counts[column])
        for column in rare_encoder.frequent
    }
    for step in (
        imputer,
        label_encoder,
        rare_encoder,
        scaler.only(
            [column for column in numeric_cols if column not in low_cardinality]
        ),
    ):
        df = step.transform(df)
    passthrough_cols = [
        column
        for column in (*numeric_cols, *label_encoder.levels)
        if column not in one_hot_levels
    ]
    return PassengerFeatures(
        df, FeatureLayout.one_hot(passthrough_cols, one_hot_levels)
    )
