"""A retail sales warehouse on Spark that loads order files into a star schema and builds a dashboard."""

__version__ = "0.1.0"
