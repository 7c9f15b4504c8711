"""The three record types and their wire formats."""
