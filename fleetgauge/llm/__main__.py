"""Entry point for the corpus operators CLI."""

from fleetgauge.llm.cli import main

if __name__ == "__main__":
    main()
