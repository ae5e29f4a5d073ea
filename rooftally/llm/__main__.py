"""Command-line interface for corpus jobs: ``python -m rooftally.llm JOB FOLDER [options]``."""

from rooftally import cli
from rooftally.llm import jobs

if __name__ == "__main__":
    cli.main(jobs=cli.discover_jobs(jobs))
