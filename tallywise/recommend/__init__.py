"""Collaborative filtering using Pearson correlation on a rating matrix kept in long format."""
