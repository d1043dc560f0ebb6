"""CLI entry point for the corpus jobs: ``python -m clientele.llm JOB --data FOLDER``."""

from clientele.cli import main
from clientele.llm.jobs import JOBS

main(offered={job.__name__: job for job in JOBS})
