"""Executor-side routines that the operators run on each partition."""
