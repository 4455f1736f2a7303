"""Validate the experiment jobs' hypothesis tests against textbook formulas on each restaurant's sorted values."""

import math
from itertools import combinations
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from tallywise.inference import normality
from tallywise.inference.proportions import with_proportion_test
from tallywise.inference.samples import select_observations, count_values_by_arm
from tallywise.jobs import experiments
from tallywise.operators import ranking
from tallywise.plans import skew
from tests.support import assert_same_rows, read_exported_csv, load, to_pandas, to_spark

STANDARD_NORMAL = NormalDist()


def normal_tail(z):
    return math.erfc(z / math.sqrt(2)) / 2


def f_tail(f, df1, df2):
    """Compute the F distribution's survival function by integrating the density of ln F."""
    u, weights = np.polynomial.legendre.leggauss(400)
    u = math.log(f) + 30 * ((u + 1) / 2) ** 2 * 2
    weights = weights * np.sqrt((u - math.log(f)) / 60) * 60
    log_beta = (
        math.lgamma(df1 / 2) + math.lgamma(df2 / 2) - math.lgamma((df1 + df2) / 2)
    )
    ratio = np.exp(u) * df1 / df2
    return float(
        weights
        @ np.exp(df1 / 2 * np.log(ratio) - (df1 + df2) / 2 * np.log1p(ratio) - log_beta)
    )


def shapiro(values):
    x = np.sort(values)
    n = len(values)
    if n < 3 or x[0] == x[-1]:
        return np.nan, np.nan
    poly = np.polynomial.polynomial.polyval
    m = np.array(
        [STANDARD_NORMAL.inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)]
    )
    a = m / np.linalg.norm(m)
    tail_size = 0 if n == 3 else 1 if n < 6 else 2
    for offset, correction in enumerate(
        [normality.OUTERMOST_WEIGHT, normality.SECOND_WEIGHT][:tail_size]
    ):
        a[-1 - offset] += poly(n**-0.5, correction)
        a[offset] = -a[-1 - offset]
    a[tail_size : n - tail_size] *= math.sqrt(
        1 - 2 * (a[:tail_size] ** 2).sum()
    ) / np.linalg.norm(a[tail_size : n - tail_size])
    w = (a @ x) ** 2 / (n * x.var())
    if n == 3:
        return w, max(
            6 / math.pi * (math.asin(min(w, 1) ** 0.5) - math.asin(0.75**0.5)), 0
        )
    if n <= 11:
        y = -math.log(poly(n, normality.SMALL_LIMIT) - math.log(1 - w))
        return w, normal_tail(
            (y - poly(n, normality.SMALL_MEAN))
            / math.exp(poly(n, normality.SMALL_LOG_DEVIATION))
        )
    mean = poly(math.log(n), normality.LARGE_MEAN)
    log_std = poly(math.log(n), normality.LARGE_LOG_DEVIATION)
    return w, normal_tail((math.log(1 - w) - mean) / math.exp(log_std))


def anova(groups):
    pooled = np.concatenate(groups)
    k = len(groups)
    ss_within = sum(len(group) * group.var() for group in groups)
    if ss_within < 1e-18:
        return np.nan, np.nan
    f = (
        (len(pooled) * pooled.var() - ss_within)
        / (k - 1)
        / (ss_within / (len(pooled) - k))
    )
    return f, f_tail(f, k - 1, len(pooled) - k)


def levene(groups):
    return anova([np.abs(group - np.median(group)) for group in groups])


def t_tests(a, b):
    va = a.var(ddof=1) / len(a)
    vb = b.var(ddof=1) / len(b)
    mean_diff = a.mean() - b.mean()
    if va + vb < 1e-18:
        return (np.nan,) * 5
    f, p = anova([a, b])
    welch_t = mean_diff / math.sqrt(va + vb)
    dof = (va + vb) ** 2 / (va**2 / (len(a) - 1) + vb**2 / (len(b) - 1))
    return math.copysign(f**0.5, mean_diff), p, welch_t, dof, f_tail(welch_t**2, 1, dof)


def mann_whitney(a, b):
    u = (np.sign(a[:, None] - b).sum() + len(a) * len(b)) / 2
    n = len(a) + len(b)
    ties = np.unique(np.concatenate([a, b]), return_counts=True)[1]
    z = (abs(u - len(a) * len(b) / 2) - 0.5) / math.sqrt(
        len(a) * len(b) / 12 * (n + 1 - (ties**3 - ties).sum() / (n * n - n))
    )
    return u, z, min(2 * normal_tail(z), 1)


def group_total_bills(rows, column):
    return {
        name: group.to_numpy()
        for name, group in rows.dropna(subset="total_bill").groupby(column).total_bill
    }


@pytest.fixture(scope="module")
def bills(rough):
    """Return the dirty bills plus synthetic restaurants covering small sample sizes and unequal or zero variance."""
    rng = np.random.default_rng(3)
    frames = [load(rough, "restaurant_bills")]
    for restaurant_id, (size, std) in enumerate(
        [*((n, 3) for n in range(1, 14)), (40, 15), (40, 1), (5, 0), (60, 3)]
    ):
        amounts = np.concatenate(
            [rng.normal(50, std, size), rng.normal(52, 3 * bool(std), size)]
        ).round(2)
        days = rng.choice(["Fri", "Sat", "Sun"], 2 * size)
        columns = {
            "total_bill": amounts,
            "smoker": np.repeat(["Yes", "No"], size),
            "day_name": days,
        }
        frames.append(pd.DataFrame(columns).assign(restaurant_id=restaurant_id))
    frames.append(
        pd.DataFrame({"restaurant_id": [99], "smoker": ["yes"], "total_bill": [1.0]})
    )
    return pd.concat(frames, ignore_index=True)


def test_shapiro_wilk_matches_published_example(spark):
    weights = to_spark(
        spark,
        arm=["men"] * 11,
        pounds=[148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236],
    )
    result = normality.shapiro_wilk(
        count_values_by_arm(select_observations(weights, "pounds", "arm"))
    ).first()
    assert (result.w, result.normal_p, result.median) == pytest.approx(
        (0.7888, 0.0067, 162), abs=5e-5
    )


def test_normality_tests(spark, bills, monkeypatch):
    monkeypatch.setattr(normality, "RUN_PIECE", 7)
    expected = [
        (restaurant_id, smoker, len(values), *shapiro(values), False)
        for restaurant_id, rows in bills.groupby("restaurant_id")
        for smoker, values in group_total_bills(rows, "smoker").items()
    ]
    actual = experiments.normality_tests(spark, to_spark(spark, **bills))
    assert_same_rows(actual, pd.DataFrame(expected, columns=actual.columns), 1e-7)


def test_t_tests(spark, bills):
    expected = []
    for restaurant_id, rows in bills.groupby("restaurant_id"):
        a, b = (group_total_bills(rows, "smoker").get(arm, []) for arm in ("Yes", "No"))
        if min(len(a), len(b)) >= 2:
            expected.append(
                (restaurant_id, len(a), len(b), a.mean(), b.mean(), *t_tests(a, b))
            )
    actual = experiments.t_tests(spark, to_spark(spark, **bills))
    assert_same_rows(actual, pd.DataFrame(expected, columns=actual.columns), 1e-7)


def test_ab_test_selects_method_from_assumption_checks(spark, bills, tmp_path):
    expected = []
    for restaurant_id, rows in bills.groupby("restaurant_id"):
        a, b = (group_total_bills(rows, "smoker").get(arm, []) for arm in ("Yes", "No"))
        normal_p = np.min([shapiro(a)[1], shapiro(b)[1]])
        if np.isnan(normal_p):
            result = ("none", np.nan, np.nan)
        elif normal_p < 0.05:
            result = ("mann_whitney", *mann_whitney(a, b)[::2])
        else:
            result = (
                ("welch", *t_tests(a, b)[2::2])
                if levene([a, b])[1] < 0.05
                else ("student", *t_tests(a, b)[:2])
            )
        expected.append(
            (
                restaurant_id,
                len(a),
                len(b),
                *result,
                None if result[0] == "none" else result[2] < 0.05,
            )
        )
    actual = to_pandas(
        experiments.ab_test_by_smoker(
            spark, to_spark(spark, **bills), output=str(tmp_path)
        )
    )
    assert set(actual.test_name) == {"none", "mann_whitney", "welch", "student"}
    assert_same_rows(actual, pd.DataFrame(expected, columns=actual.columns), 1e-7)
    assert {"mean_a", "normal_p_b", "levene_p"} <= set(
        read_exported_csv(tmp_path, "ab_test_checks")
    )


def test_multi_group_comparison_with_large_table_plans(
    spark, bills, tmp_path, monkeypatch
):
    monkeypatch.setattr(ranking, "WINDOW_ROWS", 0)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "LOOKUP_TILE_ROWS", 10)
    actual = to_pandas(
        experiments.group_test_by_day(
            spark, to_spark(spark, **bills), output=str(tmp_path)
        )
    )
    expected = []
    for restaurant_id, rows in bills.groupby("restaurant_id"):
        groups = [
            group
            for group in group_total_bills(rows, "day_name").values()
            if len(group) >= 3 and np.ptp(group)
        ]
        if len(groups) > 1:
            ranks = pd.Series(np.concatenate(groups)).rank()
            mean_ranks = ranks.groupby(
                np.repeat(range(len(groups)), list(map(len, groups)))
            ).transform("mean")
            h = (len(ranks) - 1) * mean_ranks.var() / ranks.var()
            kruskal = (h, f_tail(h / (len(groups) - 1), len(groups) - 1, 1e7))
            all_normal = all(shapiro(group)[1] >= 0.05 for group in groups)
            use_kruskal = not all_normal or levene(groups)[1] < 0.05
            decision = (
                ("kruskal", kruskal[1] < 0.05)
                if use_kruskal
                else ("anova", anova(groups)[1] < 0.05)
            )
            expected.append(
                (
                    restaurant_id,
                    len(groups),
                    len(ranks),
                    all_normal,
                    *levene(groups),
                    *anova(groups),
                    *kruskal,
                    *decision,
                )
            )
    assert set(actual.test_name) == {"anova", "kruskal"}
    assert_same_rows(actual, pd.DataFrame(expected, columns=actual.columns), 1e-6)
    medians = (
        read_exported_csv(tmp_path, "bills_by_day")
        .query("day_name == 'Sat'")
        .set_index("restaurant_id")["median"]
    )
    assert medians.to_dict() == pytest.approx(
        bills.query("day_name == 'Sat'")
        .groupby("restaurant_id")
        .total_bill.median()
        .to_dict()
    )


def test_tukey_pairs(spark, bills):
    actual = to_pandas(
        experiments.tukey_day_pairs(spark, to_spark(spark, **bills))
    ).set_index(["restaurant_id", "day_a", "day_b"])
    rng = np.random.default_rng(0)
    num_pairs = 0
    for restaurant_id, rows in bills.groupby("restaurant_id"):
        groups = group_total_bills(rows, "day_name")
        if any(map(np.ptp, groups.values())):
            dof = sum(len(group) - 1 for group in groups.values())
            pooled_variance = (
                sum(len(group) * group.var() for group in groups.values()) / dof
            )
            simulated = np.ptp(
                rng.normal(size=(len(groups), 100_000)), axis=0
            ) / np.sqrt(rng.chisquare(dof, 100_000) / dof)
            for a, b in combinations(groups, 2):
                row = actual.loc[restaurant_id, a, b]
                std_error = math.sqrt(
                    pooled_variance / 2 * (1 / len(groups[a]) + 1 / len(groups[b]))
                )
                assert row.mean_diff == pytest.approx(
                    groups[b].mean() - groups[a].mean(), abs=1e-9
                )
                assert row.p_adjusted == pytest.approx(
                    (simulated > abs(row.mean_diff) / std_error).mean(), abs=0.007
                )
                assert (simulated > row.margin / std_error).mean() == pytest.approx(
                    0.05, abs=0.003
                )
                assert row.reject == (row.p_adjusted < 0.05)
                num_pairs += 1
    assert num_pairs == len(actual)


def test_age_rank_tests(spark, rough):
    passengers, patients = (
        load(rough, table).dropna(subset="age") for table in ("passengers", "patients")
    )
    samples = {
        "passenger_sex": [
            passengers.age[passengers.sex == sex].to_numpy()
            for sex in ("female", "male")
        ],
        "patient_outcome": [
            patients.age[patients.outcome == outcome].to_numpy() for outcome in (1, 0)
        ],
    }
    actual = experiments.age_rank_tests(spark, rough)
    expected = [
        (name, len(a), len(b), *mann_whitney(a, b)) for name, (a, b) in samples.items()
    ]
    assert_same_rows(actual, pd.DataFrame(expected, columns=actual.columns))


def test_proportion_test_from_aggregated_counts(spark):
    counts = to_spark(
        spark,
        successes_a=[300, 0, 0],
        n_a=[1000, 5, 0],
        successes_b=[250, 0, 1],
        n_b=[1100, 5, 2],
    )
    first, *undefined = with_proportion_test(counts).collect()
    assert (first.z, first.p_value) == pytest.approx((3.785786, 0.000153223), rel=1e-5)
    assert [(row.z, row.p_value) for row in undefined] == [(None, None)] * 2


def test_survival_comparisons_exclude_unknown_groups(spark, rough):
    actual = to_pandas(experiments.survival_proportion_tests(spark, rough)).set_index(
        "comparison"
    )
    passengers = load(rough, "passengers")
    alone, family = (
        passengers.query(f"sib_sp + parch {op} 0").survived for op in ("==", ">")
    )
    assert actual.loc["alone"].tolist()[:4] == pytest.approx(
        [len(alone), len(family), alone.mean(), family.mean()]
    )
    assert (
        actual.n_a["cabin"] == passengers.cabin.count()
        and actual.n_b["sex"] == (passengers.sex == "male").sum()
    )


def test_mean_intervals_use_95_percent_confidence_level(spark, rough):
    columns = dict(load(rough, "restaurant_bills").items()) | dict(
        load(rough, "passengers").items()
    )
    for row in experiments.mean_intervals(spark, rough).collect():
        values = columns[row.column_name].dropna()
        assert (row.n, (row.lower_bound + row.upper_bound) / 2) == pytest.approx(
            (len(values), values.mean())
        )
        assert f_tail(
            ((row.upper_bound - row.mean) / values.sem()) ** 2, 1, row.n - 1
        ) == pytest.approx(0.05)


def test_resampled_means(spark, rough):
    draws = to_pandas(experiments.resampled_means(spark, rough))
    ages = load(rough, "passengers").set_index("passenger_id").age
    assert len(draws) == 1000 and list(ages[draws.passenger_id]) == list(draws.age)
    np.testing.assert_allclose(
        draws.sample_mean, draws.groupby("sample_no").age.transform("mean")
    )
    np.testing.assert_allclose(
        draws[["mean_of_means", "population_mean"]] - [draws.age.mean(), ages.mean()],
        0,
        atol=1e-9,
    )
    assert abs(draws.age.mean() - ages.mean()) < 0.15 * ages.std()
