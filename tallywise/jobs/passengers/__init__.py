"""Ship passenger jobs: data cleaning, feature engineering and a survival classifier."""

from tallywise.jobs.passengers.codes import passenger_level_codes
from tallywise.jobs.passengers.features import (
    near_constant_flags,
    passenger_derived_features,
    passenger_feature_table,
)
from tallywise.jobs.passengers.survival import (
    survival_feature_importance,
    survival_forest,
)

__all__ = [
    "near_constant_flags",
    "passenger_derived_features",
    "passenger_feature_table",
    "passenger_level_codes",
    "survival_feature_importance",
    "survival_forest",
]
