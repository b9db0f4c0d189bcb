"""Score topic messages with predicted wait times."""
