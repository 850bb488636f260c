"""Entry point for ``python -m rosterflow`` and for ``spark-submit``."""

from rosterflow.cli import main

if __name__ == "__main__":
    main()
