"""Retail sales and customer analytics on Apache Spark, from raw feeds to retention actions."""

__version__ = "0.1.0"
