"""A/B tests, multi-group comparisons, confidence intervals and resampling."""

from tallywise.jobs.experiments.courses import course_rating_test
from tallywise.jobs.experiments.populations import (
    age_ab_decisions,
    age_rank_tests,
    box_stats,
    mean_intervals,
    resampled_means,
    survival_proportion_tests,
)
from tallywise.jobs.experiments.restaurants import (
    ab_test_by_smoker,
    group_test_by_day,
    normality_tests,
    small_group_rank_tests,
    t_tests,
    tip_correlation,
    tukey_day_pairs,
)

__all__ = [
    "ab_test_by_smoker",
    "age_ab_decisions",
    "age_rank_tests",
    "box_stats",
    "course_rating_test",
    "group_test_by_day",
    "mean_intervals",
    "normality_tests",
    "resampled_means",
    "small_group_rank_tests",
    "survival_proportion_tests",
    "t_tests",
    "tip_correlation",
    "tukey_day_pairs",
]
