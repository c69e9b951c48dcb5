"""Identity correlation and eligibility tables, kept up to date with Apache Spark."""

__version__ = "0.1.0"
