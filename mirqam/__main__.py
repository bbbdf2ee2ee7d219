"""CLI entry point for ``python -m mirqam`` and ``spark-submit``."""

from mirqam.cli import main

if __name__ == "__main__":
    main()
