"""Categorical encoding: rare-level grouping, label encoding and one-hot encoding."""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, posexplode

from tallywise.functions.sqltext import array_sql, literal, literals, quote
from tallywise.operators.census import Levels, collect_value_counts
from tallywise.operators.columns import with_expressions
from tallywise.operators.ranking import with_row_numbers
from tallywise.plans.skew import lookup_join
from tallywise.plans.staging import materialise

RARE = "Rare"
MAX_LISTED_LEVELS = 500


def cardinality_limit_for(min_frequency: float) -> int:
    """Return a `collect_value_counts` limit large enough to include every non-rare level."""
    return math.ceil(1 / min_frequency)


@dataclass(frozen=True)
class RareEncoder:
    """Replaces infrequent and unseen levels of string columns with `Rare`.

    Stores the frequent levels rather than the rare ones, because only their number is bounded.
    """

    frequent: dict[str, list[str]]

    @classmethod
    def from_census(
        cls, column_levels: Mapping[str, Levels], min_frequency: float
    ) -> "RareEncoder":
        """Build an encoder that keeps the levels found in at least a `min_frequency` fraction of all rows."""
        threshold = Fraction(str(min_frequency))
        return cls(
            {
                column: [
                    value
                    for value in levels.values
                    if levels.counts[value] >= threshold * levels.rows
                ]
                for column, levels in column_levels.items()
                if levels.is_text
            }
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace rare levels with `Rare`, preserving nulls."""
        return with_expressions(
            df,
            {
                c: merge_rare_sql(quote(c), literals(vals))
                for c, vals in self.frequent.items()
            },
        )

    def levels_after(self, column: str, levels: Levels) -> Levels:
        """Derive the value counts that `column` would have after `transform`."""
        counts = Counter(
            {value: levels.counts[value] for value in self.frequent[column]}
        )
        counts += Counter({RARE: levels.rows - levels.missing - counts.total()})
        return replace(levels, counts=dict(counts))


def merge_rare_sql(value: str, frequent_sql: str) -> str:
    """Build SQL that returns `value` if it is null or in the array `frequent_sql`, and `Rare` otherwise."""
    return f"if({value} IS NULL OR array_contains({frequent_sql}, {value}), {value}, {literal(RARE)})"


def fit_rare_encoder(
    df: DataFrame, columns: Sequence[str], min_frequency: float
) -> RareEncoder:
    """Fit an encoder that keeps the string levels found in at least a `min_frequency` fraction of all rows."""
    return RareEncoder.from_census(
        collect_value_counts(df, columns, cardinality_limit_for(min_frequency)),
        min_frequency,
    )


def rare_level_report(df: DataFrame, encoder: RareEncoder, target: str) -> DataFrame:
    """Report the source level count, row count, share of all rows and target mean per column and encoded level."""
    frequent_sql = f"CAST({array_sql(map(literals, encoder.frequent.values()))} AS array<array<string>>)[at]"
    return (
        df.selectExpr(
            f"posexplode({array_sql(map(quote, encoder.frequent))}) AS (at, value)",
            f"{quote(target)} AS y",
        )
        .filter("value IS NOT NULL")
        .groupBy("at", "value")
        .agg(
            F.expr("count(*) AS rows"),
            F.expr("count(y) AS known"),
            F.expr("sum(double(y)) AS total"),
        )
        .groupBy(
            "at", F.expr(merge_rare_sql("value", frequent_sql)).alias("level_name")
        )
        .agg(
            F.expr("count(*) AS source_levels"),
            F.expr("sum(rows) AS rows"),
            F.expr("try_divide(sum(total), sum(known)) AS target_mean"),
        )
        .select(
            F.expr(f"{literals(encoder.frequent)}[at] AS column_name"),
            "level_name",
            "source_levels",
            "rows",
            (col("rows") / df.groupBy().count().scalar()).alias("share"),
            "target_mean",
        )
    )


@dataclass(frozen=True)
class LabelEncoder:
    """Encodes each column's levels as 0, 1, ... in ascending order. Null and unseen values share the last code."""

    levels: dict[str, list]

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace levels with their integer codes."""
        code_exprs = {
            column: f"int(coalesce(nullif(array_position({literals(levels)}, {quote(column)}), 0) - 1, {len(levels)}))"
            for column, levels in self.levels.items()
        }
        return with_expressions(df, code_exprs)

    def inverse(self, df: DataFrame) -> DataFrame:
        """Decode integer codes back to their levels."""
        return with_expressions(
            df,
            {
                c: f"get({literals(levels)}, {quote(c)})"
                for c, levels in self.levels.items()
            },
        )


def label_encode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Label-encode each column independently, using a lookup join for high-cardinality columns."""
    column_levels = collect_value_counts(df, columns, MAX_LISTED_LEVELS)
    inlined = {
        column: levels.values
        for column, levels in column_levels.items()
        if levels.distinct <= MAX_LISTED_LEVELS
    }
    encoded = LabelEncoder(inlined).transform(df)
    for column in (column for column in columns if column not in inlined):
        lookup = materialise(
            with_row_numbers(
                df.select(quote(column)).dropna().distinct(), [column], "_code"
            )
        )
        code = coalesce(col("_code") - 1, lit(lookup.count())).cast("int")
        encoded = (
            lookup_join(encoded, lookup, [column], "left")
            .withColumn(column, code)
            .select(*map(quote, df.columns))
        )
    return encoded


@dataclass(frozen=True)
class FeatureLayout:
    """The layout of a feature vector: numeric columns followed by a one-hot flag for each listed level."""

    numbers: list[str]
    flags: dict[str, list]

    @classmethod
    def one_hot(
        cls,
        numbers: Sequence[str],
        categories: Mapping[str, Levels],
        drop_first: bool = True,
        flag_null: bool = False,
    ) -> "FeatureLayout":
        """Build a layout that one-hot encodes `categories`, by default omitting the smallest level and null."""
        flags = {
            column: levels.values[drop_first:] + [None] * flag_null
            for column, levels in categories.items()
        }
        return cls(
            list(numbers),
            {column: levels for column, levels in flags.items() if levels},
        )

    @property
    def names(self) -> list[str]:
        """Feature names in vector order; flags are named like `title_Mr` or `garage_cars_2`."""
        return self.numbers + [
            name for column in self.flags for name in self._flag_names(column)
        ]

    def vector(self, null_as: float | None = None) -> Column:
        """Assemble the features into an array of doubles, filling numeric nulls with `null_as`."""
        numeric_sql = array_sql(
            f"coalesce(double({quote(column)}), {literal(null_as)})"
            for column in self.numbers
        )
        parts = [f"CAST({numeric_sql} AS array<double>)"]
        for column, levels in self.flags.items():
            # Each one-hot vector is a slice of a constant array of zeros with a single 1 in the middle.
            zeros = f"array_repeat(0D, {len(levels)})"
            start = f"{len(levels) + 2} - {self._place(column)}"
            parts.append(
                f"slice(concat({zeros}, array(1D), {zeros}), {start}, {len(levels)})"
            )
        return F.expr(f"concat({', '.join(parts)})")

    def wide(self, df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
        """Return the features in wide format: `id_columns` plus one column per feature.

        Spark column names are case-insensitive, so a name that collides with an earlier one gets a numeric suffix.
        """
        flags = [
            f"int({quote(c)} <=> {literal(level)})"
            for c, levels in self.flags.items()
            for level in levels
        ]
        seen = Counter(name.lower() for name in id_columns)
        columns = []
        for name, expr in zip(
            self.names,
            [*(f"double({quote(column)})" for column in self.numbers), *flags],
        ):
            seen[name.lower()] += 1
            columns.append(
                f"{expr} AS {quote(name if seen[name.lower()] == 1 else f'{name}__{seen[name.lower()]}')}"
            )
        return df.selectExpr(*map(quote, id_columns), *columns)

    def long(
        self, df: DataFrame, id_columns: Sequence[str], include_zero_flags: bool = True
    ) -> DataFrame:
        """Return the features in long format: `id_columns`, `feature` and `feature_value`."""
        dense = self if include_zero_flags else FeatureLayout(self.numbers, {})
        long_df = df.select(
            *map(quote, id_columns),
            posexplode(dense.vector()).alias("_at", "feature_value"),
        ).selectExpr(
            *map(quote, id_columns),
            f"string({literals(dense.names)}[_at]) AS feature",
            "feature_value",
        )
        if include_zero_flags or not self.flags:
            return long_df
        active_flags = array_sql(
            f"get({literals(self._flag_names(c))}, {self._place(c)} - 1)"
            for c in self.flags
        )
        flags_df = df.selectExpr(
            *map(quote, id_columns), f"explode({active_flags}) AS feature", "1D"
        )
        return long_df.union(flags_df.filter("feature IS NOT NULL"))

    def _flag_names(self, column: str) -> list[str]:
        return [f"{column}_{_level_name(level)}" for level in self.flags[column]]

    def _place(self, column: str) -> str:
        """Build SQL for the 1-based position of the row's value among the encoded levels, or 0 if absent."""
        levels = self.flags[column]
        null_position = levels.index(None) + 1 if None in levels else 0
        return f"int(coalesce(array_position({literals(levels)}, {quote(column)}), {null_position}))"


def near_constant_features(long_df: DataFrame, min_frequency: float) -> DataFrame:
    """Find binary features whose minority value occurs in less than a `min_frequency` fraction of the rows.

    `long_df` must be the output of `FeatureLayout.long` with zero flags included.
    """
    counts_df = long_df.groupBy("feature", "feature_value").count()
    return (
        counts_df.groupBy("feature")
        .agg(
            F.expr("count(feature_value) AS levels"),
            F.expr("sum(count) AS total"),
            F.expr(
                "min(struct(count, feature_value)) FILTER (WHERE feature_value IS NOT NULL) AS rarer"
            ),
        )
        .filter(f"levels = 2 AND rarer.count < total * {min_frequency:.12f}")
        .selectExpr(
            "feature",
            "rarer.feature_value AS rare_value",
            "rarer.count AS rows",
            "rarer.count / total AS share",
        )
    )


def _level_name(level: object) -> str:
    if isinstance(level, float):
        return f"{level + 0.0:.9f}".rstrip("0").rstrip(".")
    return "null" if level is None else str(level)
