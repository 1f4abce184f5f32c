"""CLI entry point for the text jobs: ``python -m tillgate.llm JOB --input DIR [options]``."""

import sys

from tillgate import cli
from tillgate.llm import jobs

if __name__ == "__main__":
    sys.exit(cli.main(offered={name: getattr(jobs, name) for name in jobs.__all__}))
