"""CLI entry point for ``python -m tarnworks`` and ``spark-submit``."""

from tarnworks.cli import main

if __name__ == "__main__":
    main()
