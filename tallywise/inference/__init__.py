"""Hypothesis tests that evaluate any number of experiments at once.

`samples.select_observations` converts a table to the input schema shared by the tests: one `value` per
row, keyed by `experiment` and `arm`. Results have one row per experiment, arm or pair of arms. P-values
are two-sided, and undefined statistics are null.
"""
