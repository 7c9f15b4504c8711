"""Synthetic data, reference implementations and test helpers."""
