"""The command line: ``python -m fareguard.llm JOB DATA_DIR [--output-dir DIR] [the job's own options]``."""

from fareguard.cli import get_module_jobs, main
from fareguard.llm import jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
