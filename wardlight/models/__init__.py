"""Boosted-tree classifiers and hyperparameter search."""
