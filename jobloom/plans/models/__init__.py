"""Spark ML models that impute missing values and estimate adjusted effects."""
