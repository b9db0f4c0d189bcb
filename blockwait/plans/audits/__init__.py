"""Data quality and delivery checks for the feed."""
