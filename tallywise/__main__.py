"""CLI entry point for `python -m tallywise` and spark-submit."""

from tallywise.cli import main

if __name__ == "__main__":
    main()
