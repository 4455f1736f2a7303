"""Test profiling and cleaning jobs on small synthetic datasets with hand-computed results."""

from datetime import date, datetime

import pytest

from tallywise.jobs import (
    advertising,
    experiments,
    games,
    houses,
    passengers,
    patients,
    retail,
    reviews,
)
from tallywise.sources import tables
from tests.support import collect_sorted_rows, make_table


@pytest.fixture(scope="module")
def people(spark):
    """Passengers whose ages have a mean of 40 and quartiles of 20, 30 and 40."""
    return make_table(
        spark,
        tables.PASSENGERS,
        passenger_id=[1, 2, 3, 4, 5, 6],
        survived=[0, 0, 1, 1, 0, 1],
        age=[10.0, 20.0, 30.0, 40.0, 100.0, None],
        sex=["male", "male", "female", "female", None, "male"],
        embarked=["V", "V", "H", "H", "", None],
        full_name=[None, "Drew, Dr. Zoë  B.", None, None, None, None],
        pclass=[3] * 6,
        sib_sp=[0] * 6,
        parch=[0] * 6,
    )


@pytest.fixture(scope="module")
def homes(spark):
    """Eleven houses, so that every decile falls on an observed value."""
    return make_table(
        spark,
        tables.HOUSES,
        house_id=range(11),
        lot_area=[*range(10), 65],
        sale_price=[*map(float, range(10)), None],
        garage_cars=[1] * 5 + [2] * 5 + [None],
        street=["b"] * 4 + ["a"] * 4 + [None] * 3,
    ).coalesce(1)


def test_derives_features_from_name_and_age(spark, people):
    actual = collect_sorted_rows(passengers.passenger_derived_features(spark, people))
    assert actual[1] == (2, 0, 17, 5, 2, "Dr", 1, "YES", 60, "mature", "youngmale")


def test_skewed_column_summary_and_outlier_bounds(spark, homes):
    expected = (
        "lot_area",
        11,
        10,
        341**0.5,
        0,
        0.5,
        *range(1, 10),
        37,
        59.4,
        65,
        10 * 341**0.5,
        True,
    )
    assert collect_sorted_rows(houses.numeric_summary(spark, homes))[
        0
    ] == pytest.approx(expected)
    assert collect_sorted_rows(houses.outlier_report(spark, homes)) == [
        ("lot_area", -11, 21, 0, 1, True)
    ]
    assert ("lot_area", "sale_price", 10, 1, True) in collect_sorted_rows(
        houses.correlation_matrix(spark, homes)
    )


def test_column_roles_and_category_summary_with_half_even_rounding(spark, homes):
    expected_roles = {
        ("street", 2, "categorical", "label"),
        ("sale_price", 10, "numeric", "one_hot"),
    }
    assert expected_roles <= set(collect_sorted_rows(houses.column_roles(spark, homes)))
    assert collect_sorted_rows(
        houses.category_target_summary(spark, homes).filter("column_name = 'street'")
    ) == [
        ("street", "a", 4, 36.363636364, 4, 6, 6),
        ("street", "b", 4, 36.363636364, 4, 2, 2),
    ]


def test_category_at_exactly_one_percent_is_not_rare(spark):
    df = make_table(
        spark,
        tables.HOUSES,
        street=["a", "a", "b", "Rare"] + [None] * 196,
        sale_price=[2.0, 4.0] * 100,
    )
    actual = houses.rare_encode(spark, df)
    assert collect_sorted_rows(actual) == [
        ("street", "Rare", 2, 2, 0.01, 3),
        ("street", "a", 1, 2, 0.01, 3),
    ]


def test_measurements_by_outcome_and_by_bin(spark):
    df = make_table(
        spark, tables.PATIENTS, glucose=[0, 1, 20, None], outcome=[0, 0, 0, 1]
    )
    means_df = patients.features_by_outcome(spark, df).filter("column_name = 'glucose'")
    assert collect_sorted_rows(means_df) == [
        (0, "glucose", 3, 75, 7),
        (1, "glucose", 1, 25, None),
    ]
    non_empty_bins_df = (
        patients.measurement_histograms(spark, df)
        .filter("value_count > 0")
        .drop("column_name")
    )
    assert collect_sorted_rows(non_empty_bins_df) == [
        (1, 0, 1, 1),
        (2, 1, 2, 1),
        (20, 19, 20, 1),
    ]


def test_revenue_by_country_and_device(spark):
    df = make_table(
        spark,
        tables.GAME_PURCHASES,
        country=["fra"] * 4,
        device=["ios", "ios", "IOS", "web"],
        price=[1, 2, 9, None],
    )
    assert collect_sorted_rows(games.game_price_pivot(spark, df)) == [
        ("fra", None, 1.5, None, 1)
    ]
    expected = {
        ("country", "fra", "", 4, 3, 12, 4),
        ("country_device", "fra", "web", 1, 0, 0, None),
    }
    assert expected <= set(collect_sorted_rows(games.game_revenue_breakdown(spark, df)))


def test_review_votes_and_dates(spark):
    votes = {"helpful_yes": [0, 1, 1, 3], "total_vote": [0, 1, 1, 2]}
    times = ["2023-12-31", "2023-02-29", " 2023-12-31", None]
    df = make_table(
        spark,
        tables.PRODUCT_REVIEWS,
        review_id=range(4),
        product_id=["p"] * 4,
        review_time=times,
        **votes,
    )
    ranked_df = reviews.top_reviews(spark, df).select(
        "place", "review_id", "wilson_score"
    )
    # The Wilson lower bound for one helpful vote out of one is 1 / (1 + z * z).
    assert collect_sorted_rows(ranked_df) == [
        (1, 1, 0.206549314),
        (2, 2, 0.206549314),
        (3, 0, 0),
    ]
    date_features_df = reviews.review_date_features(spark, df).dropna()
    assert collect_sorted_rows(date_features_df) == [
        (0, date(2023, 12, 31), 2023, 12, 1, 3, "Sunday")
    ]


def test_linear_regression_and_correlation_on_three_points(spark):
    campaigns_df = make_table(
        spark,
        tables.AD_CAMPAIGNS,
        tv=[0.0, 1.0, 2.0, None],
        units_sold=[0.0, 2.0, 1.0, 9.0],
    )
    expected = (3, 0.5, 0.5, 0.5, 0.5**0.5, 2 / 3, 0.25, 75.5, 250.5)
    assert collect_sorted_rows(advertising.ad_simple_regression(spark, campaigns_df))[
        0
    ] == pytest.approx(expected)
    amounts = {"tip": [0.0, 1.0, 2.0, None], "total_bill": [0.0, 3.0, 3.0, 9.0]}
    bills_df = make_table(
        spark, tables.RESTAURANT_BILLS, restaurant_id=[1, 1, 1, 2], **amounts
    )
    assert collect_sorted_rows(experiments.tip_correlation(spark, bills_df)) == [
        (1, 3, 0.5, 0.5),
        (2, 0, None, 0.5),
    ]


def test_frequency_rank_breaks_ties_by_customer_id(spark):
    """Customer n last bought on day n. Customers 1 and 4 have two invoices, the others one."""
    customer_ids = [1, 1, 2, 3, 4, 4, 5]
    defaults = {
        "stock_code": "a",
        "description": "a",
        "quantity": 1,
        "price": 1.0,
        "country": "a",
        "sheet": "2010-2011",
    }
    lines_df = make_table(
        spark,
        tables.INVOICE_LINES,
        customer_id=customer_ids,
        invoice=list("1234567"),
        invoice_date=[datetime(2011, 1, customer_id) for customer_id in customer_ids],
        **{name: [value] * len(customer_ids) for name, value in defaults.items()},
    )
    actual = retail.customer_frequency_ranks(spark, lines_df).select(
        "customer_id", "frequency_rank", "rfm_code"
    )
    assert collect_sorted_rows(actual) == [
        (1, 4, "14"),
        (2, 1, "21"),
        (3, 2, "32"),
        (4, 5, "45"),
        (5, 3, "53"),
    ]
