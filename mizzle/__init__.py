"""Spark jobs that forecast rain for a network of weather stations."""

__version__ = "0.1.0"
