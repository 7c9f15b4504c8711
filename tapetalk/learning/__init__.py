"""Machine learning models trained on discussion and price data."""
