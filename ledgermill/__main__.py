"""Entry point for ``python -m ledgermill``; can also be passed to ``spark-submit``."""

from ledgermill.cli import main

if __name__ == "__main__":
    main()
