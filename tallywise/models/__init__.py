"""Linear and logistic regression, PCA, clustering and model evaluation."""
