"""Helpers for writing binary files from tasks to shared storage, such as HDFS or S3."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import SparkSession

from tallyroll.sources.filesystem import (
    glob,
    make_folder,
    qualify_path,
    resolve_arrow_path,
)


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its fully qualified path. Raise if it is not empty."""
    if glob(spark, folder, "*"):
        raise FileExistsError(f"{folder} is not empty")
    make_folder(spark, folder)
    return qualify_path(spark, folder)


@contextmanager
def whole_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and rename it to ``name`` on success.

    A failed attempt leaves a hidden temporary file behind. A retry overwrites the target file.
    """
    filesystem, path = resolve_arrow_path(folder)
    temp_path = f"{path}/.{name}.{uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    filesystem.move(temp_path, f"{path}/{name}")
