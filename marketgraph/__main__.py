"""CLI entry point for ``python -m marketgraph`` and ``spark-submit``."""

from marketgraph.cli import main

if __name__ == "__main__":
    main()
