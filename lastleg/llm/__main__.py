"""CLI entry point: `python -m lastleg.llm JOB --input FOLDER [--save FOLDER] [options]`."""

from lastleg.cli import run
from lastleg.registry import get_area_jobs

run(get_area_jobs("llm"), None, "lastleg.llm")
