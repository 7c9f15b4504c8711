"""Batch analyses of trades, discussion and the message log."""
