"""Gradient-boosted classifiers for hyperparameter sweeps and sparse data, fit on a bounded sample.

``millrace.learning.ensembles`` trains on all rows and runs one Spark job per level of each tree,
so a sweep would need on the order of 100,000 jobs. Spark ML also lacks leaf regularization and
early stopping, limits tree depth to 30, and densifies sparse rows. This package implements the
second-order, sparsity-aware trees of Chen and Guestrin, "XGBoost: A Scalable Tree Boosting System"
(2016). Each model is trained in a single task, so sweep trials can run in parallel.
"""

__all__ = []
