"""Command-line interface: `python -m lastleg JOB --input FOLDER [--output FOLDER] [options]`."""

import argparse
import inspect
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from typing import get_args

from lastleg.registry import Job, get_all_jobs
from lastleg.reports.commands import publish_report
from lastleg.reports.store import ReportValidationError
from lastleg.session import build_session
from lastleg.sources.batches import BatchChangedError
from lastleg.sources.warehouse import Warehouse

_ARGUMENT_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def get_delivery_commands() -> dict[str, Job]:
    return {"publish_report": publish_report, **get_all_jobs()}


def build_parser(
    jobs: Mapping[str, Job], program: str = "lastleg"
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(
        program, description="Run a job over a folder of tables."
    )
    subparsers = parser.add_subparsers(
        title="jobs", metavar="JOB", dest="job", required=True
    )
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=docstring), job
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument("--input", required=True, help="folder of the input tables")
    parser.add_argument(
        "--save", help="write the result to this new folder instead of showing it"
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit doesn't set one"
    )
    for name, parameter in _get_job_parameters(job).items():
        if name == "warehouse":
            parser.add_argument(
                "--output", required=True, help="folder of the stored tables"
            )
            parser.add_argument(
                "--namespace", help="catalog database for the report tables"
            )
        else:
            arg_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
            is_required = parameter.default is parameter.empty
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                type=_ARGUMENT_PARSERS.get(arg_type, arg_type),
                required=is_required,
                default=parameter.default,
                help=None if is_required else "default: %(default)s",
            )


def _get_job_parameters(job: Job) -> dict[str, inspect.Parameter]:
    """Return the job's parameters, excluding the Spark session and input directory."""
    return dict(list(inspect.signature(job).parameters.items())[2:])


def main(argv: Sequence[str] | None = None) -> None:
    try:
        run(get_delivery_commands(), argv)
    except (ReportValidationError, BatchChangedError) as error:
        raise SystemExit(f"refused: {error}") from error


def run(
    jobs: Mapping[str, Job], argv: Sequence[str] | None, program: str = "lastleg"
) -> None:
    """Run the job specified in `argv` and show or save its result."""
    args = build_parser(jobs, program).parse_args(argv)
    job = jobs[args.job]
    spark = build_session(args.master)
    if "output" in args:
        args.warehouse = Warehouse(spark, args.output, args.namespace)
    result = job(
        spark,
        args.input,
        **{name: getattr(args, name) for name in _get_job_parameters(job)},
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=False)
