"""Cleaning, reporting, regression and model diagnostics for regional case counts, on Spark."""

__version__ = "0.1.0"
