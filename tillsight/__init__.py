"""Analytics for merchant purchase data, built on PySpark."""

__version__ = "0.1.0"
