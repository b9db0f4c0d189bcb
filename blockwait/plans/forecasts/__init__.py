"""Models trained on observed wait times."""
