"""Regression trees, forests and boosting, each fitted as a single model on the full training set.

Training rows are not shuffled. Each pass aggregates the split histograms of every active node across all trees and
folds, then grows the trees by one level (Panda et al. 2009). MLlib uses a similar approach, but trains one model at a
time, keeps all nodes on the driver, and supports neither missing values nor leaf regularisation. Labels are summed as
integers and random draws are hashes of row and node ids, so results are independent of row order and partitioning.

A 0/1 label yields a classifier, since its squared error is equivalent to Gini impurity.
"""
