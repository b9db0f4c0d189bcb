"""Wait-time models, with training and evaluation utilities."""
