"""Entry point for ``python -m holdgraph`` and for ``spark-submit``."""

from holdgraph.cli import main

if __name__ == "__main__":
    main()
