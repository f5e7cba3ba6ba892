"""Spark analytics for directed graphs, traffic cameras and social networks."""

__version__ = "0.1.0"
