"""Baseball player jobs: principal component analysis and salary models."""

from tallywise.jobs.players.salaries import (
    player_pca_regression,
    player_pca_variance,
    player_tree_search,
)

__all__ = ["player_pca_regression", "player_pca_variance", "player_tree_search"]
