"""Decode raw frames, messages and gas-price tables into typed rows."""
