"""An append-only ledger journal in which late-arriving records produce correction entries."""

from collections.abc import Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.functions.numbers import or_zero
from tallyroll.functions.time import END_OF_TIME, format_month, utc_month
from tallyroll.operators.arrivals import filter_landed_through, list_landing_periods
from tallyroll.operators.ownership import resolve_dated_owners
from tallyroll.operators.records import union_all
from tallyroll.operators.steps import last_non_null_before
from tallyroll.operators.transactions import (
    LEDGER_KEY,
    get_changes,
    build_instrument_series,
    transaction_time,
)
from tallyroll.sources.exports import replace_partitions
from tallyroll.sources.feeds import INTEGER_MONEY_TYPE
from tallyroll.sources.logs import Logs, money_type, read_logs
from tallyroll.sources.tables import BatchTable
from tallyroll.sources.workspace import materialize, resolve_output_folder, tidy

# (inclusive landing-time cutoff, run month)
Run = tuple[int, str]
RUNS_SCHEMA = (
    "landed_through bigint, run_month string, finished boolean, fingerprint bigint"
)

# Each run in a pass adds one window column but no extra shuffle.
RUNS_PER_PASS = 24


class Journal:
    """Stores journal entries, partitioned by ``run_month``, and tracks which runs are finished.

    The latest month stays open because records may still land in it, so its entries are recomputed
    whenever the logs change. It is marked finished once a later month has records, or on request.
    """

    def __init__(
        self, spark: SparkSession, folder: str, money: str = INTEGER_MONEY_TYPE
    ):
        self.spark, self.money = spark, money
        self.path = f"{folder}/entries"
        self._runs = BatchTable(spark, f"{folder}/runs", RUNS_SCHEMA)

    def post(self, logs: Logs, close: bool = False) -> None:
        """Post a run for each month after the last finished one. ``close`` marks them all finished.

        Records added to an already finished month are posted by the first unfinished run.
        """
        run_history = self._runs.read().collect()
        finished_runs = sorted(
            (run.landed_through, run.run_month) for run in run_history if run.finished
        )
        watermark, last_month = (
            finished_runs[-1] if finished_runs else (-END_OF_TIME, None)
        )
        periods = list_landing_periods(logs, format_month(utc_month("landed_ts")))
        pending_runs = [
            (cutoff, month)
            for cutoff, month in periods
            if cutoff > watermark and month != last_month
        ]
        fingerprint = _fingerprint_logs(logs)
        if (
            len(pending_runs) == 1
            and not close
            and (*pending_runs[0], False, fingerprint) in run_history
        ):
            return

        for runs in batched(pending_runs, RUNS_PER_PASS):
            entries = build_journal_entries(logs, runs)
            if finished_runs:
                entries = _convert_to_corrections(
                    entries, self._entries([month for _, month in finished_runs])
                )
            entries = entries.withColumn("posted", F.col("posted").cast(self.money))
            replace_partitions(entries, self.path, by=["run_month"])

            run_metadata = [
                (*run, close or run != pending_runs[-1], fingerprint) for run in runs
            ]
            run_metadata = self.spark.createDataFrame(
                pa.table([*zip(*run_metadata)], self._runs.schema.names)
            )
            self._runs.append(len(self._runs.batches()), run_metadata.coalesce(1))
            finished_runs += runs

    def read(self) -> DataFrame:
        """Return the entries of all finished runs and the open run."""
        return self._entries([run.run_month for run in self._runs.read().collect()])

    def _entries(self, months: Sequence[str]) -> DataFrame:
        schema = (
            "account_type string, seq bigint, accountId string, bank_acc_id string, "
            f"transaction_time bigint, entry string, posted {self.money}, run_month string"
        )
        entries = self.spark.read.schema(schema).parquet(
            *([self.path] if months else [])
        )
        filtered_entries = entries.where(F.col("run_month").isin(months))
        return filtered_entries.select("run_month", *entries.columns[:-1])


def build_journal_entries(logs: Logs, runs: Sequence[Run]) -> DataFrame:
    """Build the entries for consecutive runs, assuming nothing was posted before them.

    A single scan computes each change's previous value as of every run's cutoff. A ledger row gets
    its original entry in the first run where both the change and its owner have landed, and a
    correction in each later run where the previous value changes.
    """
    cutoffs = [cutoff for cutoff, _ in runs]
    logs = filter_landed_through(logs, through=cutoffs[-1])
    previous_value_steps = {
        f"previous_{index}": last_non_null_before(
            F.when(F.col("landed_ts") <= cutoff, F.col("value"))
        )
        for index, cutoff in enumerate(cutoffs)
    }

    def get_first_run_index(*landing_columns: str) -> Column:
        return sum(
            (F.greatest(*landing_columns) > cutoff).cast("int") for cutoff in cutoffs
        )

    # A row's amount is final once the immediately preceding change has landed.
    first_run = get_first_run_index("landed_ts", "known_ts")
    final_run = get_first_run_index("landed_ts", "known_ts", "previous_landed")
    run_index = F.col("run")
    is_original = F.col("turn") == 0
    base_value = F.when(is_original, F.col("value")).otherwise(
        F.get("known", run_index - 1)
    )
    return (
        build_instrument_series(logs, get_changes(logs, "landed_ts"))
        .scan(previous_landed=last_non_null_before("landed_ts"), **previous_value_steps)
        .with_columns(known=F.array(*map(or_zero, previous_value_steps)))
        .join(resolve_dated_owners(logs))
        .select(
            "*", F.posexplode(F.sequence(first_run, final_run)).alias("turn", "run")
        )
        .select(
            *LEDGER_KEY,
            "bank_acc_id",
            transaction_time(),
            F.when(is_original, "original").otherwise("correction").alias("entry"),
            (base_value - F.get("known", run_index)).alias("posted"),
            F.get(F.lit([month for _, month in runs]), run_index).alias("run_month"),
        )
        .where(_should_post())
    )


@tidy
def ledger_correction_journal(
    spark: SparkSession, source: str, output: str | None = None, close: bool = False
) -> DataFrame:
    """Post the ledger in restartable monthly runs, with corrections for late-arriving records.

    The entries for a ledger row sum to its final amount. Finished runs are never rewritten. The
    latest month stays open and is recomputed as records arrive, until ``close`` marks it finished.
    """
    logs = read_logs(spark, source)
    journal = Journal(
        spark, resolve_output_folder(spark, source, output), money_type(logs)
    )
    journal.post(logs, close)
    return journal.read()


def _convert_to_corrections(entries: DataFrame, prior_entries: DataFrame) -> DataFrame:
    """Convert original entries for already posted rows into corrections against the posted total."""
    posted_totals = materialize(
        prior_entries.groupBy(*LEDGER_KEY).agg(F.sum("posted").alias("booked"))
    )
    is_already_posted = (F.col("entry") == "original") & F.col("booked").isNotNull()
    correction_columns = {
        "entry": F.when(is_already_posted, "correction").otherwise(F.col("entry")),
        "posted": F.col("posted")
        - F.when(is_already_posted, F.col("booked")).otherwise(0),
    }
    joined = entries.join(posted_totals, list(LEDGER_KEY), "left")
    return joined.withColumns(correction_columns).where(_should_post()).drop("booked")


def _should_post() -> Column:
    return (F.col("entry") == "original") | (F.col("posted") != 0)


def _fingerprint_logs(logs: Logs) -> int:
    """Compute a checksum that changes when a record is added to any log."""
    hashes = union_all(
        log.select(F.hash("seq", "landed_ts").alias("mark")) for log in logs.values()
    )
    return hashes.agg(or_zero(F.sum("mark"))).first()[0]
