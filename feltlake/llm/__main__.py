"""Command line: ``python -m feltlake.llm <report> <data_dir> [options]``."""

from feltlake.cli import discover_jobs, main
from feltlake.llm import queries

if __name__ == "__main__":
    main(offered=discover_jobs(queries))
