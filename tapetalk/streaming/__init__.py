"""Structured Streaming jobs: producers, the topic processor and live views."""
