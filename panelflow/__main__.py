"""CLI entry point for ``python -m panelflow`` and ``spark-submit``."""

from panelflow.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
