"""CLI entry point. Run ``python -m storepulse``, or pass this file to ``spark-submit``."""

from storepulse.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
