"""Command-line entry point for the corpus jobs."""

from plotscout.cli import discover_jobs, main
from plotscout.llm import queries

if __name__ == "__main__":
    main(offered=discover_jobs([queries]))
