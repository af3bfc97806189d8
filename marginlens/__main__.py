"""CLI entry point for ``python -m marginlens`` and ``spark-submit``."""

from marginlens.cli import main

if __name__ == "__main__":
    main()
