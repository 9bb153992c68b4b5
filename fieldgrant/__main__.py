"""CLI entry point for `python -m fieldgrant` and `spark-submit fieldgrant/__main__.py`."""

from fieldgrant.cli import main

if __name__ == "__main__":
    main()
