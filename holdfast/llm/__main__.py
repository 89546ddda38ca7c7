"""Command-line entry point for the corpus jobs: `python -m holdfast.llm JOB INPUT [--output FOLDER]`."""

from holdfast.cli import main
from holdfast.llm import jobs

if __name__ == "__main__":
    main(offered={name: getattr(jobs, name) for name in jobs.__all__})
