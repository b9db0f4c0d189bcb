"""Metrics for the dashboard."""
