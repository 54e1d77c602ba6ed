from collections.abc import Callable

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests.llm.support import COLLIDING_NAMES


@pytest.fixture(scope="session")
def table(spark, tmp_path_factory) -> Callable[..., DataFrame]:
    """Factory for Parquet-backed DataFrames, with extra columns to expose name collisions."""

    def create_table(rows: list[tuple], files: int = 1, **dtypes: str) -> DataFrame:
        table_dir = tmp_path_factory.mktemp("table")
        schema = pa.schema(dtypes)
        for i in range(files):
            part = pa.Table.from_pylist(
                [dict(zip(dtypes, row)) for row in rows[i::files]], schema
            )
            for name in COLLIDING_NAMES:
                part = part.append_column(name, pa.repeat("extra", part.num_rows))
            pq.write_table(part, table_dir / f"part-{i}.parquet")
        return spark.read.parquet(str(table_dir))

    return create_table


@pytest.fixture(scope="session")
def documents(table) -> Callable[..., DataFrame]:
    """Factory for (doc_id, text[, lang, source]) DataFrames. Bare texts use their index as ID."""

    def create_documents(rows: list, files: int = 1) -> DataFrame:
        rows = [
            row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
        ]
        return table(
            rows, files, doc_id="int64", text="string", lang="string", source="string"
        )

    return create_documents
