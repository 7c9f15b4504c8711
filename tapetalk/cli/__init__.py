"""Command-line interface that exposes each library job as a subcommand."""
