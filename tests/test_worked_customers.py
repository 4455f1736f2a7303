"""Test customer, user-similarity and k-NN jobs on small synthetic datasets with hand-computed results."""

from datetime import datetime

import pytest

from tallywise.jobs import movies, patients, retail
from tallywise.jobs.patients.exploration import MEASUREMENTS
from tallywise.sources import tables
from tests.support import collect_sorted_rows, make_table

FIRST, SECOND = "2009-2010", "2010-2011"


def invoice_lines(spark, *lines):
    customer_id, invoice, dates, quantity, sheet = zip(*lines)
    defaults = {
        name: ["x"] * len(lines) for name in ("stock_code", "description", "country")
    }
    columns = {
        "customer_id": customer_id,
        "invoice": invoice,
        "quantity": quantity,
        "sheet": sheet,
    }
    dates = list(map(datetime.fromisoformat, dates))
    return make_table(
        spark,
        tables.INVOICE_LINES,
        invoice_date=dates,
        price=[2.0] * len(lines),
        **columns,
        **defaults,
    )


@pytest.fixture(scope="module")
def two_years(spark):
    """Two years of invoice lines.

    The final recencies of 1, 10, 375 and 405 days score 5, 4, 2 and 1; the frequency ranks score 5, 1, 2 and 4.
    """
    return invoice_lines(
        spark,
        (1, "10", "2010-01-05", 1, FIRST),
        (1, "11", "2011-12-09 12:00", 2, SECOND),
        (2, "20", "2011-12-01", 5, SECOND),
        (2, "C21", "2011-12-05", -5, SECOND),
        (3, "30", "2010-12-01", 1, FIRST),
        (3, "30", "2010-11-30", 1, SECOND),
        (4, "40", "2010-11-01", 4, FIRST),
        (5, "50", "2010-06-01", 3, FIRST),
        (5, "51", "2011-06-01", -3, SECOND),
    )


def test_late_line_adds_monetary_but_not_frequency_and_refund_clears_segment(
    spark, two_years
):
    assert collect_sorted_rows(retail.rfm_yearly_merge(spark, two_years)) == [
        (1, "hibernating", 1, 2, 6, "champions"),
        (2, None, 10, 1, 10, "promising"),
        (3, "potential_loyalists", 375, 1, 4, "hibernating"),
        (4, "loyal_customers", 405, 1, 8, "at_risk"),
        (5, "cant_loose", None, None, None, None),
    ]


def test_segment_profile_uses_unweighted_means(spark):
    # Each customer buys a day after the previous one, so customer n scores n for both recency and frequency.
    lines_df = invoice_lines(
        spark, *((n, str(n), f"2011-12-0{n}", n * n, SECOND) for n in range(1, 6))
    )
    assert collect_sorted_rows(retail.rfm_segment_profile(spark, lines_df)) == [
        ("champions", 1, 6, 1, 50),
        ("hibernating", 2, 9.5, 1, 5),
        ("loyal_customers", 1, 7, 1, 32),
        ("need_attention", 1, 8, 1, 18),
    ]


def test_lifetime_summary_caps_outliers_and_counts_whole_days(spark):
    # Of these 101 sorted quantities, the 2nd is 1 and the 100th is 3, which puts the outlier cap at 6.
    single = [(2, "20", "2011-01-01", 1, SECOND)] * 99
    repeat = [
        (1, "10", "2011-11-12 18:00", 3, SECOND),
        (1, "11", "2011-11-27 17:00", 1000, SECOND),
    ]
    assert collect_sorted_rows(
        retail.lifetime_summary(spark, invoice_lines(spark, *single, *repeat))
    ) == [(1, 2, 2, 4, 9)]


def test_neighbour_relation_can_be_asymmetric(spark):
    profiles = {
        1: [1, 2, 3, 4],
        2: [1, 3, 2, 4],
        3: [2, 5],
        4: [3, 3, 3, 3],
        5: [4, 3, 2, 1],
    }
    rows = [
        (user, movie, float(rating))
        for user, profile in profiles.items()
        for movie, rating in enumerate(profile)
    ]
    ratings_df = make_table(
        spark,
        tables.MOVIE_RATINGS,
        **dict(zip(("user_id", "movie_id", "rating"), zip(*rows))),
    )
    movies_df = make_table(spark, tables.MOVIES, movie_id=range(4), title=list("abcd"))
    actual = movies.similar_users(spark, ratings_df, movies=movies_df, common_above=0)
    assert collect_sorted_rows(actual) == [
        (1, 2, 4, 0.8),
        (2, 1, 4, 0.8),
        (3, 1, 2, 1),
        (3, 2, 2, 1),
    ]


def test_knn_includes_self_and_breaks_ties_by_lowest_id(spark):
    measurements = dict.fromkeys(MEASUREMENTS, [1] * 5) | {
        "glucose": [100, 110, 120, 200, None]
    }
    df = make_table(
        spark,
        tables.PATIENTS,
        patient_id=range(5),
        outcome=[1, 1, 0, 0, 1],
        **measurements,
    )
    actual = patients.diabetes_knn_scores(spark, df, k=2)
    assert collect_sorted_rows(actual) == [
        (0, 1, 1, 1),
        (1, 1, 1, 1),
        (2, 0, 0.5, 0),
        (3, 0, 0, 0),
    ]
