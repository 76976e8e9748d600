"""Run one corpus job: ``python -m yieldframe.llm JOB --data FOLDER --output FOLDER``."""

from yieldframe.llm.cli import run_job
from yieldframe.llm.jobs import JOBS

if __name__ == "__main__":
    run_job(JOBS)
