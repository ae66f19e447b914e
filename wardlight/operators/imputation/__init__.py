"""Imputation strategies. Each takes hourly rows with missing values as null and returns the same rows, imputed."""
