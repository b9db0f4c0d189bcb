"""CLI entry point for ``python -m blockwait`` and ``spark-submit``."""

from blockwait.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
