"""CLI entry point for `python -m plotscout` and spark-submit."""

from plotscout.cli import main

if __name__ == "__main__":
    main()
