"""Spark jobs that load, clean, model and report on farm-subsidy deliveries."""

__version__ = "0.1.0"
