"""Lowtide scores mobile-money customers for cash shortfall risk using Spark."""

__version__ = "0.1.0"
