"""Fault injection that interrupts a job mid-write to simulate a cluster failure."""

from collections.abc import Callable
from pathlib import Path

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tallyroll.sources.tables import BatchTable


class Stopped(Exception):
    """Raised to simulate a failed write."""


class WriteFailureInjector:
    """Fails each batch write under the registered directories once, leaving a partial file."""

    def __init__(self, monkeypatch):
        self.folders, self.failed = set(), set()
        original_append = BatchTable.append

        def fail_first_append(
            table: BatchTable, batch: int, df: DataFrame
        ) -> DataFrame:
            batch_dir = Path(table.path, f"batch={batch}")
            if self.folders & set(batch_dir.parents) and not batch_dir.exists():
                self.failed.add(batch_dir)
                batch_dir.mkdir(parents=True)
                (batch_dir / "part-torn.parquet").write_text("PAR1")
                raise Stopped(batch_dir)
            return original_append(table, batch, df)

        monkeypatch.setattr(BatchTable, "append", fail_first_append)

    def run_through(self, job: Callable[[], DataFrame], output_dir: Path) -> DataFrame:
        """Run a job, restarting it after each injected failure until all its writes succeed."""
        self.folders.add(output_dir)
        while True:
            try:
                result_df = job()
                break
            except Stopped:
                continue
            except StreamingQueryException as error:
                if Stopped.__name__ not in str(error):
                    raise
        self.folders.remove(output_dir)
        assert any(output_dir in batch_dir.parents for batch_dir in set(self.failed))
        return result_df
