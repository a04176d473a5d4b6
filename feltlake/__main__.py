"""Command-line entry point."""

from feltlake.cli import main

if __name__ == "__main__":
    main()
