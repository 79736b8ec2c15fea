"""CLI entry point for ``python -m bedwave`` and ``spark-submit bedwave/__main__.py``."""

from bedwave.cli import main

if __name__ == "__main__":
    main()
