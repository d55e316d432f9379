"""Replicate, model, mask, test and monitor warehouse tables with PySpark."""

__version__ = "0.1.0"
