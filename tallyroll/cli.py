"""Run any job from the command line. Options are derived from the job's function signature."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from tallyroll.jobs import JOBS
from tallyroll.plans.ledger.cutover import compare_ledgers
from tallyroll.session import build_session
from tallyroll.sources.exports import FORMATS, export
from tallyroll.sources.workspace import (
    resolve_output_folder,
    passing_steps,
    require_no_overlap,
)
from tallyroll.streaming.runner import Pace


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named job. If it writes no tables itself, export its result to the output folder."""
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    spark = build_session(f"tallyroll {job_name}")
    if job_name == compare_ledgers.__name__:
        if n_rows := compare_ledgers(spark, **options).count():
            raise SystemExit(f"the ledgers disagree on {n_rows} rows")
        return

    job = JOBS[job_name]
    source = options.pop("source")
    parameters = inspect.signature(job).parameters
    if "pace" in parameters:
        options["pace"] = Pace(options.pop("max_files"), options.pop("interval"))
    if "output" in parameters:
        report_path = options.pop("report")
        file_format = "parquet"
    else:
        report_path = options.pop("output")
        file_format = options.pop("file_format")
    if report_path:
        resolve_output_folder(spark, source, report_path)
        if "output" in options:
            require_no_overlap(spark, options["output"], report_path)

    with passing_steps(spark):
        result = job(spark, source, **options)
        if report_path:
            export(result, report_path, file_format)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tallyroll", description="Run one job on a bank's feeds."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        summary = doc.splitlines()[0].replace("%", "%%")
        _add_options(subparsers.add_parser(name, help=summary, description=doc), job)
    compare_parser = subparsers.add_parser(
        compare_ledgers.__name__, help="Fail if two CSV ledgers differ."
    )
    for folder in ("old", "new", "output"):
        compare_parser.add_argument(folder)
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parameters = inspect.signature(job).parameters
    parser.add_argument("source", help="folder with the logs or the raw feeds")
    parser.add_argument("output", help="folder to write to")
    if "output" in parameters:
        parser.add_argument(
            "--report", help="separate folder for the job's result, as Parquet"
        )
    else:
        parser.add_argument("--file-format", choices=FORMATS, default="parquet")
    if "pace" in parameters:
        parser.add_argument("--max-files", type=int, help="files per table and batch")
        parser.add_argument(
            "--interval", help='keep running, with a batch every e.g. "1 minute"'
        )

    for name, parameter in parameters.items():
        if name in ("spark", "source", "output", "pace"):
            continue
        flag = f"--{name.replace('_', '-')}"
        default = parameter.default
        if isinstance(default, bool):
            parser.add_argument(flag, action="store_true")
        else:
            arg_type = str if default is None else type(default)
            parser.add_argument(
                flag, type=arg_type, default=default, help="default: %(default)s"
            )
