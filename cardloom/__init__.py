"""Spark jobs that turn a nested trading-card catalog into a warehouse and design analyses."""

__version__ = "0.1.0"
