"""House sales: profiling, feature engineering and price models."""

from tallywise.jobs.houses.penalised import (
    house_penalised_boosting,
    house_penalised_predictions,
)
from tallywise.jobs.houses.profile import (
    category_target_summary,
    column_roles,
    correlated_columns,
    correlation_matrix,
    missing_correlation,
    missing_patterns,
    missing_table,
    numeric_summary,
    outlier_report,
    profile_house_files,
    rare_encode,
)

__all__ = [
    "category_target_summary",
    "column_roles",
    "correlated_columns",
    "correlation_matrix",
    "house_penalised_boosting",
    "house_penalised_predictions",
    "missing_correlation",
    "missing_patterns",
    "missing_table",
    "numeric_summary",
    "outlier_report",
    "profile_house_files",
    "rare_encode",
]
