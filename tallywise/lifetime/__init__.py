"""Probabilistic models of customer purchase frequency and spend."""
