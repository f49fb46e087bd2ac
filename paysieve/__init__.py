"""Screen large tables of payments for signs of money laundering with Apache Spark."""

__version__ = "0.1.0"
