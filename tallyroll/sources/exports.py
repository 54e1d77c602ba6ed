"""Export results as CSV or Parquet directories, partitioned tables or a single CSV file.

Each export overwrites existing output and returns a DataFrame that reads the written data back.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import closing
from functools import partial
from itertools import accumulate, batched

import pyarrow as pa
from pyarrow import csv
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyroll.session import get_partition_count
from tallyroll.sources.filesystem import (
    glob,
    resolve_hadoop_path,
    open_file,
    qualify_path,
    write_file,
)

FORMATS = ("csv", "parquet")

# Use RFC 4180 quoting and no trimming so that any string round-trips unchanged.
CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Maximum rows per CSV file, or per block of a single-file export. Each is read by one task:
# quoted values may contain line breaks, so Spark cannot split a file.
BLOCK_ROWS = 250_000
PARTS_PER_CONCAT = 1_000
COPY_BUFFER_BYTES = 2**20
SINGLE_FILE_NAME = "part-00000.csv"


def export(rows: DataFrame, output: str, file_format: str = "parquet") -> DataFrame:
    """Write files that can be read in parallel, preserving sort order within and across files."""
    if file_format not in FORMATS:
        raise ValueError(
            f"unknown format {file_format!r}: choose one of {', '.join(FORMATS)}"
        )
    spark = rows.sparkSession
    if file_format == "parquet":
        _replacing(rows).parquet(output)
        return spark.read.schema(rows.schema).parquet(output)
    _replacing(rows).options(maxRecordsPerFile=BLOCK_ROWS, **CSV_OPTIONS).csv(
        output, header=True
    )
    return read_csv(spark, output, rows.schema)


def read_csv(
    spark: SparkSession, directory: str, schema: StructType, header: bool = True
) -> DataFrame:
    """Read a directory of CSV files, failing on any row that does not match the schema."""
    # With the default nullValue, quoted empty strings would also be read as null.
    options = {
        "mode": "FAILFAST",
        "nullValue": "\uffff",
        "multiLine": True,
        **CSV_OPTIONS,
    }
    return spark.read.schema(schema).options(header=header, **options).csv(directory)


def export_partitioned(rows: DataFrame, output: str, by: Sequence[str]) -> DataFrame:
    """Write a Parquet table partitioned on the ``by`` columns.

    Each task writes a file per partition it has rows for. With many partitions, cluster rows first.
    """
    _replacing(rows).partitionBy(*by).parquet(output)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(output).select(rows.columns)
    )


def replace_partitions(rows: DataFrame, output: str, by: Sequence[str]) -> None:
    """Overwrite only the partitions of a Parquet table that are present in ``rows``.

    Spark stages the new files and swaps the partition directories only once all are complete.
    """
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*by).parquet(output)


def export_single_csv(rows: DataFrame, output: str) -> DataFrame:
    """Write sorted rows as one CSV file, and read them back with their position as ``row_no``.

    Part files are sorted and written in parallel, then concatenated on the file system. Their sizes
    give row-aligned byte offsets, so the file is read back in parallel regardless of its content.
    """
    spark = rows.sparkSession
    header = f"{','.join(rows.columns)}\n".encode()
    options = CSV_OPTIONS | {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
    _replacing(rows).options(maxRecordsPerFile=BLOCK_ROWS, **options).csv(output)
    written_df = read_csv(spark, output, rows.schema, header=False)
    parts = (
        written_df.groupBy("_metadata.file_name", "_metadata.file_size")
        .count()
        .collect()
    )
    parts.sort(key=lambda part: _part_sort_key(part["file_name"]))
    _concat_part_files(spark, output, header)
    write_file(spark, f"{output}/_SUCCESS")

    sizes, counts = ([part[name] for part in parts] for name in ("file_size", "count"))
    starts = (
        [*accumulate(sizes, initial=len(header))][:-1],
        [*accumulate(counts, initial=1)][:-1],
    )
    columns = [pa.array(values, pa.int64()) for values in (sizes, counts, *starts)]
    blocks_df = spark.createDataFrame(
        pa.table(columns, ["size", "count", "offset", "first_row"])
    )
    file_path = qualify_path(spark, f"{output}/{SINGLE_FILE_NAME}")
    return blocks_df.repartition(get_partition_count(spark, len(parts))).mapInArrow(
        partial(_read_blocks, file_path, header, to_arrow_schema(written_df.schema)),
        f"row_no bigint, {written_df.schema.toDDL()}",
    )


def _part_sort_key(name: str) -> tuple[int, ...]:
    return tuple(map(int, re.search(r"part-(\d+)-[^/]*-c(\d+)\.csv$", name).groups()))


def _concat_part_files(spark: SparkSession, output: str, header: bytes) -> None:
    """Concatenate the part files into one file: in place on HDFS, by streaming copy elsewhere."""
    names = sorted(glob(spark, output, "part-*"), key=_part_sort_key)
    parts = [resolve_hadoop_path(spark, name)[1] for name in names]
    filesystem, target = resolve_hadoop_path(spark, f"{output}/{SINGLE_FILE_NAME}")
    hadoop = spark._jvm.org.apache.hadoop
    non_empty_parts = [
        part for part in parts if filesystem.getFileStatus(part).getLen()
    ]
    if filesystem.getScheme() == "hdfs":
        write_file(spark, f"{output}/{SINGLE_FILE_NAME}", header)
        for batch in batched(non_empty_parts, PARTS_PER_CONCAT):
            path_array = spark.sparkContext._gateway.new_array(
                hadoop.fs.Path, len(batch)
            )
            for index, part in enumerate(batch):
                path_array[index] = part
            filesystem.concat(target, path_array)
    else:
        with closing(filesystem.create(target)) as output_stream:
            output_stream.write(header)
            for part in non_empty_parts:
                with closing(filesystem.open(part)) as input_stream:
                    hadoop.io.IOUtils.copyBytes(
                        input_stream, output_stream, COPY_BUFFER_BYTES
                    )
    for part in parts:
        filesystem.delete(part, False)


def _read_blocks(
    file: str, header: bytes, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    parse_options = csv.ParseOptions(newlines_in_values=True)
    convert_options = csv.ConvertOptions(
        column_types=schema,
        null_values=[""],
        strings_can_be_null=True,
        quoted_strings_can_be_null=False,
    )
    for block in (block for batch in batches for block in batch.to_pylist()):
        with open_file(file) as stream:
            data = header + stream.read_at(block["size"], block["offset"])
        read_options = csv.ReadOptions(block_size=len(data), use_threads=False)
        table = csv.read_csv(
            pa.BufferReader(data), read_options, parse_options, convert_options
        )
        row_numbers = pa.arange(block["first_row"], block["first_row"] + block["count"])
        yield from table.add_column(0, "row_no", row_numbers).to_batches()


def _replacing(rows: DataFrame) -> DataFrameWriter:
    return rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
