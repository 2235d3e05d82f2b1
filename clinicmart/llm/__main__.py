"""``python -m clinicmart.llm JOB SOURCE [options]`` runs a job on a corpus."""

from clinicmart.cli import main
from clinicmart.jobs import discover_jobs
from clinicmart.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
