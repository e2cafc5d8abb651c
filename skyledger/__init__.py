"""Skyledger: ingest, model, audit and analyse daily weather series on Spark."""

__version__ = "0.1.0"
