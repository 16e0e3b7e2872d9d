"""Iterative graph algorithms implemented with DataFrame joins and aggregations."""
