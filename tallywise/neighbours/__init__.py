"""Nearest-neighbour joins, and the k-NN voting, imputation and outlier scoring built on them."""
