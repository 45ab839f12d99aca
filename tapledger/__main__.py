"""Entry point for ``python -m tapledger`` and for ``spark-submit``."""

from tapledger.cli import main

if __name__ == "__main__":
    main()
