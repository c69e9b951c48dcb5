"""Entry point for ``python -m musterroll`` and for ``spark-submit``."""

from musterroll.cli import main

if __name__ == "__main__":
    main()
