"""Backtests of predictions and gas prices against observed outcomes."""
