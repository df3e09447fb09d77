"""CLI entry point. Run with ``python -m jobloom`` or pass this file to spark-submit."""

from jobloom.cli import main

if __name__ == "__main__":
    main()
