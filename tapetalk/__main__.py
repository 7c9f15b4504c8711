"""CLI entry point for ``python -m tapetalk`` and ``spark-submit tapetalk/__main__.py``."""

from tapetalk.cli.main import main

if __name__ == "__main__":
    main()
