"""Queries for the market dashboard panels."""
