"""CLI entry point for the corpus jobs, with the same options as all other jobs."""

from shelfcast.cli import jobs_in, main
from shelfcast.llm import jobs

if __name__ == "__main__":
    main(offered=jobs_in(jobs))
