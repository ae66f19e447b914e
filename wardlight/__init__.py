"""Sepsis-prediction data preparation, training and evaluation on Apache Spark."""

__version__ = "0.2.0"
