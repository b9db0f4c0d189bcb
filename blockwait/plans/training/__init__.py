"""Training and evaluation of the wait model on gas-price snapshots."""
