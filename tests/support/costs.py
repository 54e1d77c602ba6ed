"""Helpers for counting the rows a job shuffles or materializes."""

from pyspark.sql import DataFrame, DataFrameWriter


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute the plan and count the rows written by all shuffles that include `column`."""

    def count_subtree(node) -> int:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            return count_subtree(
                node.executedPlan() if name == "AdaptiveSparkPlan" else node.plan()
            )
        shuffles_column = name == "Exchange" and column in list(
            node.schema().fieldNames()
        )
        rows_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_column
            else 0
        )
        return rows_written + sum(
            count_subtree(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return count_subtree(df._jdf.queryExecution().executedPlan())


def track_intermediate_row_counts(monkeypatch) -> list[int]:
    """Return a list that records the row count of each intermediate table written from now on."""
    row_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count(writer: DataFrameWriter, path: str, *args, **kwargs) -> None:
        original_write(writer, path, *args, **kwargs)
        if "/step-" in path:
            row_counts.append(writer._spark.read.parquet(path).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    return row_counts
