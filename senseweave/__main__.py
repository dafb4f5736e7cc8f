"""Entry point for ``python -m senseweave`` and for spark-submit."""

from senseweave.cli import main

if __name__ == "__main__":
    main()
