"""Run a corpus job from the command line and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from tallyroll.llm import queries
from tallyroll.session import build_session
from tallyroll.sources.workspace import passing_steps

JOBS = (
    queries.quality_verdicts,
    queries.quality_scores,
    queries.jaccard_groups,
    queries.line_dedup,
    queries.benchmark_leaks,
    queries.secret_spans,
    queries.source_mix,
    queries.token_counts,
    queries.token_shards,
    queries.warc_archive,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named job, writing its ``result`` and any generated ``files`` to a new folder."""
    parser = argparse.ArgumentParser(
        prog="tallyroll.llm", description="Run one job on a corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        job_parser = subparsers.add_parser(job.__name__, help=inspect.getdoc(job))
        job_parser.add_argument("source", help="folder with the corpus tables")
        job_parser.add_argument("output", help="folder to write to")
        job_parser.set_defaults(job=job)
    options = parser.parse_args(argv)

    spark = build_session(f"tallyroll {options.job.__name__}")
    writes_files = "output" in inspect.signature(options.job).parameters
    folders = (
        [options.source, f"{options.output}/files"]
        if writes_files
        else [options.source]
    )
    with passing_steps(spark):
        options.job(spark, *folders).write.parquet(f"{options.output}/result")


if __name__ == "__main__":
    main()
