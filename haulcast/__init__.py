"""Spark jobs that clean freight records, build trip features and predict late arrivals."""

__version__ = "0.1.0"
