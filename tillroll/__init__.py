"""Retail behaviour analytics on Spark, from raw order lines to segments, churn, association rules and forecasts."""

__version__ = "0.1.0"
