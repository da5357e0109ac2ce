"""Run the corpus jobs with ``python -m storepulse.llm``."""

from storepulse.llm.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
