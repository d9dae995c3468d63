"""Command-line entry point."""

from fleetgauge.cli import main

if __name__ == "__main__":
    main()
