import datetime as dt
import math
from statistics import NormalDist

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from tallywise.functions import distributions
from tallywise.functions.binning import bin_number, bounded_bin_label
from tallywise.functions.dates import elapsed_days, timestamp_literal, parse_strict_date
from tallywise.functions.sqltext import literal, quote
from tallywise.functions.studentised_range import (
    studentised_range_critical_value,
    studentised_range_sf,
    t_critical_value,
)
from tallywise.functions.text import (
    TITLE_PATTERN,
    first_match,
    prefix_token_count,
    uppercase_key,
    word_count,
)
from tallywise.functions.votes import wilson_lower_bound
from tests.support import to_spark


def values(df, column):
    return [row[0] for row in df.select(column).collect()]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text() | st.floats(allow_nan=False) | st.integers(-(2**63), 2**63 - 1),
        max_size=12,
    )
)
def test_sql_literals_round_trip(spark, items):
    items = [*items, "${env:HOME}", "it's \\ odd", -(2**63), 5e-324, None, True]
    assert list(spark.range(1).selectExpr(*map(literal, items)).first()) == items


def test_quotes_column_names_with_special_characters(spark):
    name = "1st `floor`.area*"
    assert spark.range(1).toDF(name).selectExpr(quote(name)).columns == [name]


def test_bins_are_right_inclusive(spark):
    ages = to_spark(spark, age=[0, 18, 19, 24, None])
    assert values(ages, bin_number("age", [18, 18, 23])) == [1, 1, 3, 4, None]
    assert values(ages, bounded_bin_label("age", [0, 18, 23], ["a", "b"])) == [
        None,
        "a",
        "b",
        None,
        None,
    ]


def test_elapsed_days_round_down(spark):
    starts = ["2011-12-09 12:50", "2011-12-11 12:00", dt.date(2011, 12, 10)]
    assert list(
        spark.range(1)
        .select(
            *(
                elapsed_days(timestamp_literal(s), timestamp_literal("2011-12-11"))
                for s in starts
            )
        )
        .first()
    ) == [1, -1, 1]


def test_parse_strict_date_accepts_only_valid_iso_dates(spark):
    texts = [
        "2024-02-29",
        "2023-02-29",
        "2024-2-29",
        " 2024-02-29",
        "2024-02-29\n",
        "2024-02-29 10:00",
        "٢٠٢٤-02-29",
        None,
    ]
    assert (
        values(to_spark(spark, day=texts), parse_strict_date("day"))
        == [dt.date(2024, 2, 29)] + [None] * 7
    )


def test_text_features(spark):
    # These names are synthetic test data.
    names = to_spark(spark, name=["Drew,  Dr. A\tDrake", "No title", "", None])
    assert values(names, word_count("name")) == [4, 2, 1, None]
    assert values(names, prefix_token_count("name", "Dr")) == [3, 0, 0, None]
    assert values(names, first_match("name", TITLE_PATTERN)) == ["Dr", None, None, None]
    assert values(
        to_spark(spark, a=["é ", "x"], b=["b", None]), uppercase_key(["a", "b"])
    ) == ["É _B", None]


def test_wilson_lower_bound_matches_known_values(spark):
    votes = to_spark(spark, up=[600, 2, 100, 0], total=[1000, 2, 101, 0])
    assert values(votes, wilson_lower_bound("up", "total")) == pytest.approx(
        [0.569309, 0.342380, 0.946033, 0], abs=1e-6
    )


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        (distributions.normal_sf("7"), math.erfc(7 / math.sqrt(2)) / 2),
        (distributions.normal_quantile("0.001"), NormalDist().inv_cdf(0.001)),
        (distributions.t_two_sided_p_value("-3", "1"), 1 - 2 * math.atan(3) / math.pi),
        (distributions.t_two_sided_p_value("0", "7.5"), 1),
        (distributions.t_two_sided_p_value("2", "1e9"), math.erfc(2 / math.sqrt(2))),
        (
            distributions.t_two_sided_p_value("0.5", "1e13"),
            math.erfc(0.5 / math.sqrt(2)),
        ),
        (distributions.f_sf("4", "2", "10"), (1 + 2 * 4 / 10) ** -5),
        (distributions.chi_squared_sf("5", "2"), math.exp(-2.5)),
    ],
    ids=range(8),
)
def test_distribution_functions_match_closed_forms(spark, expression, expected):
    assert spark.range(1).selectExpr(expression).first()[0] == pytest.approx(
        expected, rel=1e-6
    )


def test_distribution_functions_return_null_when_undefined(spark):
    undefined = (
        expr(distributions.f_sf("NULL", "2", "10")),
        t_critical_value(0.05, lit(0)),
    )
    assert tuple(spark.range(1).select(*undefined).first()) == (None, None)


def test_studentised_range_matches_published_tables(spark):
    cases = to_spark(spark, groups=[3, 4, 10, 4], df=[1, 10, 20, 240])
    assert values(
        cases, studentised_range_critical_value(0.05, "groups", "df")
    ) == pytest.approx([26.976, 4.3266, 5.0079, 3.65874], rel=3e-5)


def test_studentised_range_matches_students_t_for_two_groups(spark):
    cases = to_spark(
        spark, t=[0.0, 0.3, 2.0, 40.0, 3.0, 4.0], df=[5, 1, 2, 1, 30, 1_000_000]
    )
    range_p_value = studentised_range_sf(expr("t * sqrt(2)"), lit(2), "df")
    assert values(cases, range_p_value) == pytest.approx(
        values(cases, expr(distributions.t_two_sided_p_value("t", "df"))), rel=1e-6
    )
    critical_values = cases.withColumn("t", t_critical_value(0.05, "df"))
    assert values(
        critical_values, expr(distributions.t_two_sided_p_value("t", "df"))
    ) == pytest.approx([0.05] * 6, rel=1e-7)
