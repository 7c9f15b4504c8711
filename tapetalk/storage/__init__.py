"""Storage layer: keyed Parquet tables, batch directories and their maintenance."""
