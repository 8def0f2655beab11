"""CLI entry point: ``python -m weirline.llm JOB --input FOLDER --output FOLDER``."""

import sys

from weirline import cli
from weirline.llm.jobs import JOBS

if __name__ == "__main__":
    sys.exit(cli.main(only=JOBS))
