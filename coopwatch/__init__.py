"""Anomaly detection for poultry-house climate readings, built on PySpark."""

__version__ = "0.1.0"
