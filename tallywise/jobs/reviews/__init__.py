"""Product review jobs: ratings, ranking and date features."""

from tallywise.jobs.reviews.ranking import (
    product_time_weighted_rating,
    review_date_features,
    top_reviews,
)

__all__ = ["product_time_weighted_rating", "review_date_features", "top_reviews"]
