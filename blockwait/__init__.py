"""Estimate how long pending Ethereum transactions wait for their block, on Apache Spark."""

__version__ = "0.1.0"
