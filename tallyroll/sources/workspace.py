"""Scratch storage in the cluster's shared folder, so intermediate results survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial, wraps
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyroll.sources.feeds import FEEDS
from tallyroll.sources.filesystem import resolve_hadoop_path, qualify_path
from tallyroll.sources.logs import FILES_TABLE, table_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_created_intermediates: ContextVar[list[str]] = ContextVar("steps_made")
_intermediate_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors.

    Only a local session may leave it unset, in which case a temporary folder is used.
    """
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = _temporary_folder()
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this application's subfolder of the shared folder."""
    app_id = spark.sparkContext.applicationId
    return f"{shared_folder(spark)}/tallyroll-{app_id}/{label}-{uuid4().hex}"


def resolve_output_folder(spark: SparkSession, source: str, output: str | None) -> str:
    """Return a job's output folder: ``output`` if given, otherwise a new scratch path.

    Jobs overwrite their output, so a folder that overlaps the source's tables or feeds is rejected.
    """
    if output is None:
        return new_scratch_path(spark, "output")
    table_paths = [
        table_path(source, table)
        for table in (FILES_TABLE, *(feed.table for feed in FEEDS))
    ]
    for path in (*table_paths, *(f"{source}/{feed.name}" for feed in FEEDS)):
        require_no_overlap(spark, path, output)
    return output


def require_no_overlap(spark: SparkSession, kept: str, output: str) -> None:
    """Raise ``ValueError`` if ``output`` equals, contains or is inside the input path ``kept``."""
    outer, inner = sorted(
        qualify_path(spark, path).rstrip("/") + "/" for path in (kept, output)
    )
    if inner.startswith(outer):
        raise ValueError(f"writing to {output} would replace input in {kept}")


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write the rows to an intermediate Parquet table in the shared folder and read them back.

    Besides truncating the lineage, this gives the planner accurate size statistics and lets
    downstream reads prune columns and get row counts from the file footers.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "step")
    _created_intermediates.get([]).append(folder)
    # Dictionary encoding would slow the write and make the planner underestimate the data size.
    rows.write.option("parquet.enable.dictionary", "false").parquet(
        folder, compression=compression
    )
    materialized_df = spark.read.schema(rows.schema).parquet(folder)
    _intermediate_folders[materialized_df] = folder
    return materialized_df


def materialize_with_metrics(
    rows: DataFrame, *aggregates: Column, compression: str | None = None
) -> tuple[DataFrame, list]:
    """Like :func:`materialize`, but also return aggregate metrics observed during the write."""
    observation = Observation()
    metric_exprs = {
        f"aggregate_{index}": aggregate for index, aggregate in enumerate(aggregates)
    }
    observed_df = rows.observe(
        observation, *(expr.alias(name) for name, expr in metric_exprs.items())
    )
    materialized_df = materialize(observed_df, compression)
    metrics = observation.get
    return materialized_df, [metrics[name] for name in metric_exprs]


@contextmanager
def passing_steps(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete, on exit, the intermediate tables that :func:`materialize` creates inside the block.

    Yields a function that materializes a DataFrame in the enclosing scope, so the block's result
    lives as long as that scope's intermediate tables.
    """
    outer_context = copy_context()
    created_folders = []
    token = _created_intermediates.set(created_folders)
    try:
        yield partial(outer_context.run, materialize)
    finally:
        _created_intermediates.reset(token)
        for folder in created_folders:
            _remove_intermediate(spark, folder)


def tidy(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to delete its intermediate tables on exit. It must write its own result."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args: object, **kwargs: object) -> DataFrame:
        with passing_steps(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def is_materialized(rows: DataFrame) -> bool:
    """Return whether this exact DataFrame was returned by :func:`materialize`."""
    return rows in _intermediate_folders


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete results of :func:`materialize` that a loop no longer needs."""
    for df in dfs:
        _remove_intermediate(df.sparkSession, _intermediate_folders.pop(df))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate the lineage with a reliable checkpoint. Cheaper than materializing in long loops."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def _remove_intermediate(spark: SparkSession, folder: str) -> None:
    filesystem, hadoop_path = resolve_hadoop_path(spark, folder)
    filesystem.delete(hadoop_path, True)


def _temporary_folder() -> str:
    folder = tempfile.mkdtemp(prefix="tallyroll-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
