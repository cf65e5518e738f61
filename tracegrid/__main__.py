"""Command-line entry point, also usable with ``spark-submit``."""

from tracegrid.cli import main

if __name__ == "__main__":
    main()
