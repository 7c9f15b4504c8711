"""Data sources: captured tables, topics and the dictionary file."""
