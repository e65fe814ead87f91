"""CLI entry point for `python -m tidepanel` and `spark-submit`."""

from tidepanel.cli import main

if __name__ == "__main__":
    main()
