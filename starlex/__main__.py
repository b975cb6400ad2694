"""Command-line entry point."""

from starlex.cli import main

if __name__ == "__main__":
    main()
