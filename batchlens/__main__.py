"""Entry point for ``python -m batchlens`` and ``spark-submit``."""

from batchlens.cli import main

if __name__ == "__main__":
    main()
