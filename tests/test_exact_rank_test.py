"""Validate the exact Mann-Whitney test against brute-force enumeration of rank assignments."""

import itertools
import math

import numpy as np
import pytest

from tallywise.inference.rank_distribution import (
    count_arrangements_up_to,
    exact_p_value,
)
from tallywise.jobs import experiments
from tallywise.sources.tables import RESTAURANT_BILLS
from tests.support import load, collect_sorted_rows, make_table


def brute_force_p_value(u, n_a, n_b):
    rank_combinations = itertools.combinations(range(n_a + n_b), min(n_a, n_b))
    u_statistics = np.array(
        [sum(ranks) - math.comb(len(ranks), 2) for ranks in rank_combinations]
    )
    return np.mean(np.abs(2 * u_statistics - n_a * n_b) >= abs(2 * u - n_a * n_b))


@pytest.mark.parametrize(
    ("n_a", "n_b"), [(1, 1), (1, 9), (2, 2), (3, 20), (7, 4), (8, 8)]
)
def test_every_p_value_matches_enumeration(n_a, n_b):
    for u in range(n_a * n_b + 1):
        assert exact_p_value(u, n_a, n_b) == pytest.approx(
            brute_force_p_value(u, n_a, n_b), rel=1e-12
        )


def test_supports_one_very_large_group():
    n_large = 10**12
    assert count_arrangements_up_to(8 * n_large, 8, n_large) == math.comb(
        n_large + 8, 8
    )
    # At this size the eight normalised ranks are effectively uniform on [0, 1], so P(sum < 1) = 1/8!.
    assert exact_p_value(n_large, 8, n_large) == pytest.approx(
        2 / math.factorial(8), rel=1e-9
    )


def test_each_p_value_method_matches_hand_computed_results(spark):
    restaurants = {
        1: ([5, 6, 7, 8], [1, 2, 3, 4]),
        2: ([1, 1], [2, 3]),
        3: ([4, 4], [4]),
        4: ([1, 2], [None]),
        5: ([None], []),
        6: ([0], range(1, 40)),
        7: (range(9), range(10, 19)),
    }
    groups = [
        (key, arm, amounts)
        for key, arms in restaurants.items()
        for arm, amounts in zip(("Yes", "No"), arms)
    ]
    bills = [(key, arm, bill) for key, arm, amounts in groups for bill in amounts]
    columns = dict(
        zip(
            ("restaurant_id", "smoker", "total_bill"),
            zip(*bills, (1, "yes", 4), (1, None, 5)),
        )
    )
    p_tied, p_large = (
        round(math.erfc(diff / math.sqrt(2 * variance)), 9)
        for diff, variance in ((1.5, 1.5), (40, 128.25))
    )
    assert collect_sorted_rows(
        experiments.small_group_rank_tests(
            spark, make_table(spark, RESTAURANT_BILLS, **columns)
        )
    ) == [
        (1, 4, 4, 16, "exact", round(2 / 70, 9), True),
        (2, 2, 2, 0, "normal", p_tied, False),
        (3, 2, 1, 1, "none", None, None),
        (4, 2, 0, 0, "none", None, None),
        (5, 0, 0, 0, "none", None, None),
        (6, 1, 39, 0, "exact", 0.05, False),
        (7, 9, 9, 0, "normal", p_large, True),
    ]


def test_rank_tests_match_brute_force_on_sample_data(spark, medium):
    bills = load(medium, "restaurant_bills")
    results = {
        row.restaurant_id: row
        for row in experiments.small_group_rank_tests(spark, medium).collect()
    }
    num_enumerated = 0
    for restaurant_id, group in bills.groupby("restaurant_id"):
        yes, no = (
            group.total_bill[group.smoker == arm].dropna().to_numpy()
            for arm in ("Yes", "No")
        )
        row, n_total = results.pop(restaurant_id), len(yes) + len(no)
        assert (row.n_yes, row.n_no, row.u) == (
            len(yes),
            len(no),
            (np.sign(yes[:, None] - no) + 1).sum() / 2,
        )
        assert (row.p_method == "exact") == (
            0 < min(len(yes), len(no)) <= 8 and len({*yes, *no}) == n_total
        )
        if row.p_method == "exact" and math.comb(n_total, len(yes)) < 500_000:
            assert row.p_value == pytest.approx(
                brute_force_p_value(row.u, len(yes), len(no))
            )
            num_enumerated += 1
    assert num_enumerated and not results
