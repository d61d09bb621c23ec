"""Retail sales loading, data quality and reporting on Apache Spark."""

__version__ = "0.2.0"
