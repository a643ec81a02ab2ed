"""CLI entry point for the corpus jobs: ``python -m quayside.llm JOB SOURCE [options]``."""

from quayside.cli import main
from quayside.llm.queries import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
