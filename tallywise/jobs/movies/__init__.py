"""Movie rating jobs: item-based and user-based collaborative filtering."""

from tallywise.jobs.movies.recommenders import (
    common_title_ratings,
    recommender_backtest,
    sample_raters,
    similar_movies,
    similar_users,
    title_search,
    user_recommendations,
)

__all__ = [
    "common_title_ratings",
    "recommender_backtest",
    "sample_raters",
    "similar_movies",
    "similar_users",
    "title_search",
    "user_recommendations",
]
