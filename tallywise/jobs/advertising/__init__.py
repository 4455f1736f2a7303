"""Advertising campaigns: linear models of units sold."""

from tallywise.jobs.advertising.regression import (
    ad_cross_validation,
    ad_gradient_descent,
    ad_multiple_regression,
    ad_penalised_regression,
    ad_simple_regression,
)

__all__ = [
    "ad_cross_validation",
    "ad_gradient_descent",
    "ad_multiple_regression",
    "ad_penalised_regression",
    "ad_simple_regression",
]
