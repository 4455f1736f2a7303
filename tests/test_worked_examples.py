"""Test jobs against hand-computed results on small synthetic datasets covering ties, bin edges and nulls."""

import pytest

from tallywise.jobs import (
    experiments,
    files,
    games,
    houses,
    movies,
    patients,
    retail,
    reviews,
)
from tallywise.plans.staging import setting
from tallywise.sources import tables
from tallywise.sources.readers import CSV_MULTILINE_KEY, read_table
from tests.support import read_exported_csv, collect_sorted_rows, make_table


@pytest.fixture(scope="module")
def purchases(spark):
    """Purchases for five personas whose mean prices are 10, 20, 30, 40 and 40."""
    ages = [17, 17, 17, 18, 19, 24, 40, 55, 0, 30]
    prices = [5, 5, 5, 15, 20, 30, 40, 40, 99, None]
    attributes = {"country": ["fra"] * 10, "device": ["ios"] * 10, "sex": ["male"] * 10}
    return make_table(
        spark, tables.GAME_PURCHASES, age=ages, price=prices, **attributes
    )


def test_personas_weight_ages_equally_and_use_right_closed_bins(
    spark, purchases, tmp_path
):
    assert collect_sorted_rows(
        games.persona_segments(spark, purchases, output=str(tmp_path))
    ) == [
        ("FRA_IOS_MALE_0_18", 10, "D", "low"),
        ("FRA_IOS_MALE_19_23", 20, "D", "low"),
        ("FRA_IOS_MALE_24_30", 30, "C", "middle"),
        ("FRA_IOS_MALE_31_40", 40, "B", "high"),
        ("FRA_IOS_MALE_41_55", 40, "B", "high"),
    ]
    assert read_exported_csv(tmp_path, "personas_by_segment").set_index(
        "segment"
    ).total.to_dict() == {"D": 30, "C": 30, "B": 80}
    by_band = read_exported_csv(tmp_path, "personas_by_band").set_index("price_band")
    assert by_band.n.to_dict() == {"low": 2, "middle": 1, "high": 2}


def test_new_user_above_max_age_maps_to_last_bin(spark, purchases):
    new_users_df = make_table(
        spark,
        tables.GAME_PURCHASES,
        age=[80, 80, 23],
        country=["FRA", "FRA", "usa"],
        device=["ios"] * 3,
        sex=["male"] * 3,
    )
    actual = games.persona_lookup(spark, purchases, newcomers=new_users_df).drop(
        "country", "device", "sex", "age"
    )
    assert collect_sorted_rows(actual) == [
        (1, "USA_IOS_MALE_19_23", None, None),
        (2, "FRA_IOS_MALE_41_55", "B", 40),
    ]


def test_weighted_rating_favours_recent_quartiles_and_is_null_if_one_is_empty(spark):
    df = make_table(
        spark,
        tables.PRODUCT_REVIEWS,
        product_id=["a"] * 6 + ["b"] * 2,
        day_diff=[1, 2, 3, 4, 5, None, 7, 7],
        overall=[5.0, 4.0, 3.0, 2.0, 1.0, 3.0, 1.0, 2.0],
    )
    actual = reviews.product_time_weighted_rating(spark, df).select(
        "product_id", "mean_rating", "weighted_rating"
    )
    assert collect_sorted_rows(actual) == [("a", 3, 2.74), ("b", 1.5, None)]


def test_whiskers_include_value_on_iqr_fence(spark, tmp_path):
    ages = [-4.5, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 12.0, 12.5, None]
    make_table(spark, tables.PASSENGERS, age=ages).write.parquet(
        f"{tmp_path}/passengers.parquet"
    )
    make_table(spark, tables.RESTAURANT_BILLS, total_bill=[8.0]).write.parquet(
        f"{tmp_path}/restaurant_bills.parquet"
    )
    actual = experiments.box_stats(spark, str(tmp_path))
    assert collect_sorted_rows(actual) == [
        ("age", 9, 2, 4, 6, 1, 12, 2),
        ("total_bill", 1, 8, 8, 8, 8, 8, 0),
    ]


def test_tied_scores_count_half_towards_roc_auc(spark):
    df = make_table(
        spark, tables.PATIENTS, glucose=[1, 2, 2, 3, None], outcome=[0, 0, 1, 1, 1]
    )
    actual = patients.measurement_roc_curves(spark, df).drop("column_name")
    assert collect_sorted_rows(actual) == [
        (1, 1, 1, 0.875),
        (2, 1, 0.5, 0.875),
        (3, 0.5, 0, 0.875),
    ]


def test_missing_values_and_correlated_columns(spark):
    columns = {
        "lot_frontage": [1, 2, 3, None],
        "lot_area": [6, 4, 2, 4],
        "overall_qual": [1, 2, 1, 2],
    }
    df = make_table(spark, tables.HOUSES, house_id=[1, 2, 3, 4], **columns)
    missing_df = houses.missing_table(spark, df).select(
        "column_name", "missing", "missing_pct"
    )
    actual = missing_df.filter(missing_df.column_name.isin(*columns, "fence"))
    assert collect_sorted_rows(actual) == [("fence", 4, 100), ("lot_frontage", 1, 25)]
    assert [row[0] for row in houses.correlated_columns(spark, df).collect()] == [
        "lot_area"
    ]


def test_cancellations_reduce_product_and_invoice_totals(spark):
    lines_df = make_table(
        spark,
        tables.INVOICE_LINES,
        invoice=["1", "1", "C2", "3"],
        description=["mug", "cup", "mug", None],
        quantity=[5, 3, -2, 9],
        price=[0.1, 0.2, 0.1, 1.0],
    )
    assert collect_sorted_rows(retail.top_products(spark, lines_df)) == [
        (1, "cup", 3, 1),
        (2, "mug", 3, 2),
    ]
    assert collect_sorted_rows(retail.invoice_totals(spark, lines_df)) == [
        ("1", 2, 1.1),
        ("3", 1, 9),
        ("C2", 1, -0.2),
    ]


def test_title_popularity_counts_rows_across_movie_ids(spark):
    titles = ["A Lantern", "A Lantern", "lantern", "Lanterns"]
    movies_df = make_table(spark, tables.MOVIES, movie_id=[1, 2, 3, 4], title=titles)
    ratings_df = make_table(
        spark, tables.MOVIE_RATINGS, movie_id=[1, 1, 2, 3, 3, 3, 4, 4]
    )
    assert collect_sorted_rows(
        movies.title_search(spark, ratings_df, movies=movies_df, common_above=2)
    ) == [("A Lantern", 2, 3)]


def test_progress_at_threshold_is_excluded_from_both_groups(spark):
    df = make_table(
        spark,
        tables.COURSE_REVIEWS,
        course_id=[1] * 8 + [2, 2, 3, 4],
        progress=[
            76.0,
            100.0,
            120.0,
            -1.0,
            24.0,
            75.0,
            25.0,
            None,
            90.0,
            0.0,
            50.0,
            99.0,
        ],
        rating=[3.0, 4.0, 5.0, 1.0, 3.0, 1.0, 5.0, 5.0, 4.0, 4.0, 2.0, 2.0],
    )
    first, *others = collect_sorted_rows(experiments.course_rating_test(spark, df))
    # Mann-Whitney U is 5.5 over 6 pairs, with variance 6 / 12 * (6 - 6 / 20) = 2.85, so z = 2 / sqrt(2.85).
    assert first == pytest.approx(
        (1, 3, 2, 4, 2, 1, None, 1, None, 5.5, 0.236137, False), abs=1e-6
    )
    assert others == [
        (2, 1, 1, 4, 4, None, None, None, None, 0.5, None, None),
        (3, 0, 0, None, None, None, None, None, None, 0, None, None),
        (4, 1, 0, 2, None, None, None, None, None, 0, None, None),
    ]


def test_normal_ages_with_equal_variance_use_pooled_t_test(spark, tmp_path):
    columns = {
        "sex": ["female"] * 3 + ["male"] * 4 + ["Male"],
        "age": [4.0, 5.0, 6.0, 1.0, 2.0, 3.0, None, 9.0],
    }
    make_table(spark, tables.PASSENGERS, **columns).write.parquet(
        f"{tmp_path}/passengers.parquet"
    )
    make_table(spark, tables.PATIENTS, outcome=[1]).write.parquet(
        f"{tmp_path}/patients.parquet"
    )
    by_sex, by_outcome = collect_sorted_rows(
        experiments.age_ab_decisions(spark, str(tmp_path))
    )
    expected = (
        "passenger_sex",
        3,
        3,
        5,
        2,
        1,
        1,
        1,
        1,
        0,
        1,
        "student",
        13.5**0.5,
        0.021312,
        True,
    )
    assert by_sex == pytest.approx(expected, abs=1e-6)
    assert by_outcome == (
        "patient_outcome",
        0,
        0,
        *[None] * 8,
        "none",
        None,
        None,
        None,
    )


def test_csv_schema_is_inferred_from_all_values(spark, tmp_path):
    (tmp_path / "any.csv").write_text(
        'n,big,padded,no.value,note\n+1,9223372036854775808,1,,"a\nb"\n01,.5e1, 2,NA,"""\\"\n3,5.,3,"",NA \n100,,4,,\n'
    )
    actual = files.profile_csv(
        spark, tmp_path, min_continuous=3, output=f"{tmp_path}-out"
    )
    assert sorted(map(tuple, actual.collect())) == [
        ("big", 2, "double", 4, 1, 2, "numeric_categorical", None, None, None, None),
        ("n", 1, "bigint", 4, 0, 3, "numeric", 1, 2, 27.25, 1),
        (
            "no.value",
            4,
            "double",
            4,
            4,
            0,
            "numeric_categorical",
            None,
            None,
            None,
            None,
        ),
        ("note", 5, "string", 4, 1, 3, "categorical", None, None, None, None),
        ("padded", 3, "string", 4, 0, 4, "categorical", None, None, None, None),
    ]
    assert read_exported_csv(
        tmp_path.with_name(f"{tmp_path.name}-out"), "csv_overview"
    ).iloc[0].tolist() == [4, 5, 2, 0, 2, 1]


def test_csv_is_splittable_when_multiline_is_disabled(spark, tmp_path):
    (path := tmp_path / "films.csv").write_text(
        "movie_id,title\n" + "1,A film\n" * 1000
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", "2048"):
        assert read_table(spark, path, tables.MOVIES).rdd.getNumPartitions() == 1
        with setting(spark, CSV_MULTILINE_KEY, "false"):
            assert read_table(spark, path, tables.MOVIES).rdd.getNumPartitions() > 1
    assert spark.conf.get(CSV_MULTILINE_KEY, None) is None
