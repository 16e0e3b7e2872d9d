"""Marketplace interaction analytics on Spark: window statistics, a live graph and its views."""

__version__ = "0.1.0"
