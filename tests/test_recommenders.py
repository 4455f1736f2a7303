"""The user recommender's tiles and its paths for heavy users and classes, against pairing all users."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tallywise.jobs import movies
from tallywise.plans import skew, staging
from tallywise.recommend import loans, tiles
from tallywise.recommend.matrix import common_titles, build_rating_matrix
from tallywise.recommend.users import NeighbourhoodConfig
from tests.support import assert_same_rows, load, to_pandas, to_spark

POPULARITY_THRESHOLD = 20
FILMS = pd.DataFrame(
    {"movie_id": range(30), "title": [f"Film {number % 27}" for number in range(30)]}
)
NEIGHBOURHOOD_CONFIGS = {
    "whole tiles": NeighbourhoodConfig(),
    "small tiles, heavy users and classes": NeighbourhoodConfig(
        tile_users=25, longest_array=12, hit_rows=90
    ),
    "nothing but hits": NeighbourhoodConfig(hit_rows=0),
}


@pytest.fixture(scope="module")
def ratings():
    """Synthetic ratings with popular titles, duplicates, nulls and unknown movie IDs.

    User 0 is a hot key with about a third of the rows, and user 1 always gives the same rating.
    """
    rng = np.random.default_rng(0)
    popularity = 1 / np.arange(2, 34)
    ratings_pdf = pd.DataFrame(
        {
            "user_id": np.where(
                rng.random(2400) < 1 / 3, 0, rng.integers(1, 150, 2400)
            ),
            "movie_id": rng.choice(32, 2400, p=popularity / popularity.sum()),
            "rating": rng.choice([*np.arange(1, 11) / 2, 5, 5, np.nan], 2400),
        }
    )
    ratings_pdf["rating"] = ratings_pdf.rating.mask(ratings_pdf.user_id == 1, 3.5)
    # Two groups of users who rate all common titles identically and differ only on movies missing from FILMS.
    group_ratings = [
        (user, movie, rating)
        for user in range(200, 260)
        for movie, rating in (
            (0, 5),
            (1 + user % 2, 2),
            (4, 4.5),
            (100 + user % 40, 3 + user % 3),
        )
    ]
    return pd.concat(
        [ratings_pdf, pd.DataFrame(group_ratings, columns=ratings_pdf.columns)],
        ignore_index=True,
    )


def brute_force_pairs(ratings, all_ratings):
    title_counts = all_ratings.merge(FILMS).title.value_counts()
    common_ratings = ratings.merge(
        FILMS[FILMS.title.map(title_counts) > POPULARITY_THRESHOLD]
    )
    pivoted = common_ratings.pivot_table("rating", "title", "user_id")
    seen = pivoted.notna().astype(int)
    stats = pd.DataFrame(
        {
            "shared_titles": (seen.T @ seen).stack(),
            "correlation": pivoted.corr().stack(),
        }
    )
    stats = stats.rename_axis(["user_id", "neighbour_id"]).reset_index()
    has_min_overlap = 10 * stats.shared_titles > 6 * stats.user_id.map(seen.sum())
    return stats[
        has_min_overlap
        & (stats.correlation.round(9) >= 0.65)
        & (stats.user_id != stats.neighbour_id)
    ]


def brute_force_scores(pairs, ratings):
    weighted_ratings = pairs.merge(
        ratings.dropna().rename(columns={"user_id": "neighbour_id"})
    ).eval("score = correlation * rating")
    return (
        weighted_ratings.groupby(["user_id", "movie_id"])
        .score.agg(ratings="size", score="mean")
        .reset_index()
    )


@pytest.fixture(scope="module")
def pairs(ratings):
    return brute_force_pairs(ratings, ratings)


@pytest.fixture(scope="module")
def scores(pairs, ratings):
    return brute_force_scores(pairs, ratings)


@pytest.fixture(scope="module")
def matrix(spark, ratings):
    movies_df = to_spark(spark, **FILMS)
    ratings_df = to_spark(spark, **ratings)
    return build_rating_matrix(
        movies_df,
        ratings_df,
        common_titles(movies_df, ratings_df, POPULARITY_THRESHOLD),
    )


@pytest.mark.parametrize("settings", NEIGHBOURHOOD_CONFIGS)
def test_neighbours_and_scores_match_brute_force(
    spark, matrix, ratings, pairs, scores, settings, monkeypatch
):
    monkeypatch.setattr(tiles, "RATINGS_PER_STEP", 40)
    for name, value in {
        "GROUP_LENT_CELLS": 150,
        "CELLS_AT_ONCE": 100,
        "UNSUMMED_BYTES": 0,
    }.items():
        monkeypatch.setattr(loans, name, value)
    assert len(pairs) > 100
    assert_same_rows(NEIGHBOURHOOD_CONFIGS[settings].neighbours(matrix), pairs)
    for min_score in (0, 3.5):
        actual = NEIGHBOURHOOD_CONFIGS[settings].scores(
            matrix, to_spark(spark, **ratings), min_score
        )
        assert_same_rows(actual, scores[scores.score.round(9) > min_score])


def test_users_with_only_popular_titles_are_compared_as_two_classes(spark, monkeypatch):
    def spy_apply_to_tiles(left, right, on, work, schema, *sizes):
        def count_pairs(targets, candidates):
            return pa.table({"n": [len(targets) * len(candidates)]})

        pair_counts.extend(
            row.n
            for row in skew.apply_to_tiles(
                left, right, on, count_pairs, "n long", *sizes
            ).collect()
        )
        return skew.apply_to_tiles(left, right, on, work, schema, *sizes)

    pair_counts, num_users = [], 60_000
    monkeypatch.setattr("tallywise.recommend.users.apply_to_tiles", spy_apply_to_tiles)
    stars = np.random.default_rng(1).integers(1, 11, (num_users, 2)) / 2
    df = to_spark(
        spark,
        user_id=np.arange(num_users).repeat(2),
        movie_id=[0, 1] * num_users,
        rating=stars.ravel(),
    )
    actual = movies.user_recommendations(
        spark, df, movies=to_spark(spark, **FILMS)
    ).drop("title")
    expected = []
    for movie in (0, 1):
        users = np.flatnonzero(stars[:, movie] > stars[:, 1 - movie])
        score = (stars[users, movie].sum() - stars[users, movie]) / (len(users) - 1)
        expected.append(
            pd.DataFrame(
                {
                    "user_id": users,
                    "movie_id": movie,
                    "ratings": len(users) - 1,
                    "score": score,
                }
            )
        )
    assert_same_rows(actual, pd.concat(expected))
    assert sum(pair_counts) == 2 * num_users


def test_requested_pairs_are_scored_without_threshold(spark, matrix, ratings, scores):
    requested = pd.DataFrame({"user_id": range(270), "movie_id": np.arange(270) % 33})
    config = NEIGHBOURHOOD_CONFIGS["small tiles, heavy users and classes"]
    actual = config.scores_of(
        matrix, to_spark(spark, **ratings), to_spark(spark, **requested)
    )
    assert_same_rows(actual, requested.merge(scores, how="left").fillna({"ratings": 0}))


def test_backtest_scores_held_out_movies_from_training_rows(spark, ratings):
    options = {
        "movies": to_spark(spark, **FILMS),
        "common_above": POPULARITY_THRESHOLD,
        "min_score": 2.5,
    }
    actual = to_pandas(
        movies.recommender_backtest(spark, to_spark(spark, **ratings), **options)
    )
    keys = ["user_id", "movie_id"]
    mean_ratings = (
        ratings.dropna()
        .merge(FILMS)
        .groupby(keys)
        .rating.agg(actual_rating="mean")
        .reset_index()
    )
    assert sorted(actual.user_id) == sorted(
        set(mean_ratings.user_id[mean_ratings.user_id.duplicated()])
    )
    train = ratings[~ratings.set_index(keys).index.isin(actual.set_index(keys).index)]
    expected = (
        actual[keys]
        .merge(mean_ratings)
        .merge(brute_force_scores(brute_force_pairs(train, ratings), train), how="left")
    )
    expected = expected.fillna({"ratings": 0}).assign(
        recommended=expected.score.round(9) > 2.5
    )
    mae = (expected.score - expected.actual_rating).abs().mean()
    assert_same_rows(
        actual, expected.assign(hit_rate=expected.recommended.mean(), score_mae=mae)
    )
    assert (
        0 < actual.hit_rate[0] < 1
        and actual.movie_id[actual.user_id >= 200].nunique() == 4
    )
    assert_same_rows(
        movies.recommender_backtest(spark, to_spark(spark, **ratings[::-1]), **options),
        actual,
    )


def test_neighbours_respect_min_shared_titles(matrix, pairs):
    assert_same_rows(
        NeighbourhoodConfig(min_shared=5).neighbours(matrix),
        pairs[pairs.shared_titles >= 5],
    )


def test_duplicate_ratings_do_not_skew_tiles(spark, monkeypatch):
    def spy_lookup_join(df, table, on):
        sizes = skew.apply_to_tiles(
            df,
            table,
            on,
            lambda left, _: pa.table({"n": [len(left)]}),
            "n long",
            100,
            100,
        )
        assert max(row.n for row in sizes.collect()) <= 150
        return skew.lookup_join(df, table, on)

    monkeypatch.setattr("tallywise.recommend.matrix.lookup_join", spy_lookup_join)
    ratings_df = to_spark(
        spark,
        user_id=[0] * 10_000 + list(range(500)),
        movie_id=[1] * 10_500,
        rating=[4.0] * 10_500,
    )
    actual = to_pandas(
        movies.common_title_ratings(spark, ratings_df, movies=to_spark(spark, **FILMS))
    )
    assert (
        len(actual) == 500
        and actual.ratings.max() == 10_001
        and set(actual.rating) == {4}
    )


def test_recommendations_for_selected_users_from_csv(spark, ratings, scores, tmp_path):
    FILMS.to_csv(tmp_path / "films.csv", index=False)
    ratings.to_csv(tmp_path / "ratings.csv", index=False)
    options = {
        "movies": tmp_path / "films.csv",
        "common_above": POPULARITY_THRESHOLD,
        "min_score": 2,
    }
    expected = scores.query("score > 2").merge(FILMS)[
        ["user_id", "movie_id", "title", "ratings", "score"]
    ]

    sampled = to_pandas(
        movies.user_recommendations(
            spark, tmp_path / "ratings.csv", random_users=9, **options
        )
    )
    assert 0 < sampled.user_id.nunique() <= 9
    assert_same_rows(sampled, expected[expected.user_id.isin(sampled.user_id)])

    user = int(expected.user_id.mode()[0])
    unseen = expected[
        (expected.user_id == user)
        & ~expected.movie_id.isin(ratings.movie_id[ratings.user_id == user])
    ]
    assert_same_rows(
        movies.user_recommendations(
            spark, tmp_path / "ratings.csv", users=user, exclude_seen=True, **options
        ),
        unseen,
    )


def test_similar_movies_for_one_title(spark, ratings):
    options = {
        "movies": to_spark(spark, **FILMS),
        "common_above": 0,
        "titles": "Film 3",
    }
    actual = to_pandas(
        movies.similar_movies(spark, to_spark(spark, **ratings), **options)
    ).sort_values("place")
    expected = (
        ratings.merge(FILMS)
        .pivot_table("rating", "user_id", "title")
        .corr()["Film 3"]
        .round(9)
        .nlargest(10)
    )
    assert dict(zip(actual.similar_title, actual.correlation)) == pytest.approx(
        expected.to_dict()
    )


def test_sampled_raters_include_row_counts(spark, rough):
    actual = to_pandas(movies.sample_raters(spark, rough))
    assert sorted(actual.draw_no) == list(range(1, 101))
    assert list(actual.rating_rows) == list(
        load(rough, "movie_ratings").user_id.value_counts()[actual.user_id]
    )


def test_tile_partition_count_scales_with_byte_size(spark, matrix, pairs, monkeypatch):
    sizes = []
    num_partitions = staging.compute_partition_count(spark) + 3

    def fake_byte_size(df):
        sizes.append(skew.byte_size(df))
        return num_partitions * skew.TASK_BYTES

    monkeypatch.setattr("tallywise.recommend.users.byte_size", fake_byte_size)
    actual = NeighbourhoodConfig().neighbours(matrix)
    assert (
        sizes[0] > 16 * matrix.count()
        and actual.rdd.getNumPartitions() == num_partitions
    )
    assert_same_rows(actual, pairs)


def test_rating_matrix_is_aggregated_in_bounded_partitions(spark, monkeypatch):
    monkeypatch.setattr(staging, "TASK_ROWS", 100)
    num_partitions = staging.compute_partition_count(spark) + 3
    df = spark.range(100 * num_partitions).selectExpr(
        "id DIV 2 AS user_id", "1L AS movie_id", "double(id % 2) AS rating"
    )
    actual = movies.common_title_ratings(spark, df, movies=to_spark(spark, **FILMS))
    assert actual.rdd.getNumPartitions() == num_partitions
    assert [row[2:] for row in actual.collect()] == [(0.5, 2)] * (50 * num_partitions)


def test_co_rated_titles_shuffle_only_sums_above_threshold(spark, monkeypatch):
    def spy_passing_scores(self, build_partial_sums, *limits):
        shuffled_counts.append(
            build_partial_sums(1).selectExpr("sum(size(movies))").first()[0]
        )
        return passing_scores(self, build_partial_sums, *limits)

    shuffled_counts = []
    passing_scores = loans.SharedRatingSums.passing_scores
    rng = np.random.default_rng(2)
    monkeypatch.setattr(loans.SharedRatingSums, "passing_scores", spy_passing_scores)
    # Three synthetic user groups, each rating from a disjoint set of nine titles.
    rated = [
        (user, 3 * movie + user % 3)
        for user in range(300)
        for movie in rng.choice(9, 7, replace=False)
    ]
    pdf = pd.DataFrame(rated, columns=["user_id", "movie_id"]).assign(
        rating=rng.integers(4, 11, len(rated)) / 2
    )
    options = {"movies": to_spark(spark, **FILMS), "common_above": POPULARITY_THRESHOLD}
    actual = movies.user_recommendations(spark, to_spark(spark, **pdf), **options).drop(
        "title"
    )
    expected = brute_force_scores(brute_force_pairs(pdf, pdf), pdf)
    expected = expected[expected.score.round(9) > 3.5]
    assert_same_rows(actual, expected)
    assert shuffled_counts == [len(expected)] and len(expected) > 100


def test_scores_are_independent_of_bundle_size(
    spark, matrix, ratings, scores, monkeypatch
):
    monkeypatch.setattr("tallywise.recommend.bundles.BUNDLE_FILMS", 1500)
    actual = NeighbourhoodConfig().scores(matrix, to_spark(spark, **ratings), 3)
    assert_same_rows(actual, scores[scores.score.round(9) > 3])
