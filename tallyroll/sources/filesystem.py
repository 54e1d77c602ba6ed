"""File operations that the DataFrame API lacks, with the file system resolved from the path.

Functions that take a session use Hadoop. The others use Arrow, are meant to run inside tasks, and
expect a fully qualified path (see :func:`qualify_path`).
"""

import os
import re
from collections.abc import Iterator
from contextlib import closing, suppress
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at the path."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def glob(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the paths in a directory that match a glob pattern."""
    escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", directory)
    filesystem, hadoop_path = resolve_hadoop_path(spark, f"{escaped_dir}/{pattern}")
    return [
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or []
    ]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def write_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Write a small file, by default an empty marker."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(filesystem.create(hadoop_path)) as stream:
        stream.write(content)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its scheme."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system for a path, and the path within that file system."""
    scheme, _, rest = path.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, file_path = resolve_arrow_path(path)
    return filesystem.open_input_file(file_path)


def list_files(directory: str) -> Iterator[tuple[str, int]]:
    """Yield the name and modification time (epoch milliseconds) of each file in a directory."""
    filesystem, dir_path = resolve_arrow_path(directory)
    if not isinstance(filesystem, LocalFileSystem):
        infos = filesystem.get_file_info(FileSelector(dir_path))
        yield from (
            (info.base_name, info.mtime_ns // 10**6) for info in infos if info.is_file
        )
        return
    # A local directory can be listed lazily, without loading all file names into memory.
    with os.scandir(dir_path) as entries:
        for entry in entries:
            with suppress(FileNotFoundError):
                if entry.is_file():
                    escaped_name = entry.name.encode(errors="backslashreplace").decode()
                    yield escaped_name, entry.stat().st_mtime_ns // 10**6
