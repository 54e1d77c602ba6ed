"""Maintain a current-state accounts table by upserting batches of partial updates."""

from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.functions.numbers import truncating_div
from tallyroll.functions.time import END_OF_TIME, utc_month
from tallyroll.operators.arrivals import list_landing_periods
from tallyroll.operators.records import RECORD_ORDER
from tallyroll.operators.state import ACCOUNT_STATE_COLUMNS, get_account_writes
from tallyroll.sources.feeds import ACCOUNTS
from tallyroll.sources.layout import TableLayout
from tallyroll.sources.progress import IngestProgress
from tallyroll.sources.tables import KeyedTable
from tallyroll.sources.workspace import resolve_output_folder, tidy


class CurrentAccounts:
    """A table with one row per account. Each field stores its (ts, seq) for last-write-wins."""

    def __init__(self, spark: SparkSession, folder: str):
        versioned_type = "struct<ts: bigint, seq: bigint, value: string>"
        fields = (f"{name} {versioned_type}" for name in ACCOUNT_STATE_COLUMNS)
        schema = f"accountId string, {', '.join(fields)}, last_ts bigint"
        self.table = KeyedTable(
            spark, folder, schema, ["accountId"], TableLayout(["accountId"])
        )

    def apply(self, batch: int, account_log: DataFrame) -> None:
        """Upsert a batch of account records. Arrival order and duplicates have no effect."""
        versioned_fields = (
            F.when(
                F.col(name).isNotNull(),
                F.struct(*RECORD_ORDER, F.col(name).alias("value")),
            ).alias(name)
            for name in ACCOUNT_STATE_COLUMNS
        )
        updates = get_account_writes(account_log).select(
            "accountId", *versioned_fields, F.col("ts").alias("last_ts")
        )
        updated_ids = updates.select("accountId").distinct()
        existing = self.table.look_up(updates, batch).join(
            updated_ids, "accountId", "semi"
        )
        latest_fields = (
            F.max(name).alias(name) for name in (*ACCOUNT_STATE_COLUMNS, "last_ts")
        )
        self.table.upsert(
            batch,
            existing.unionByName(updates).groupBy("accountId").agg(*latest_fields),
        )

    def read(self) -> DataFrame:
        """Return the current state of every account."""
        values = (F.col(f"{name}.value").alias(name) for name in ACCOUNT_STATE_COLUMNS)
        return self.table.read().select("accountId", *values, "last_ts")


@tidy
def account_state_upsert(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert the account log into the current-accounts table, one batch per landing quarter.

    Each batch records the files it ingests, so the next run resumes with the unprocessed files.
    """
    output = resolve_output_folder(spark, source, output)
    accounts = CurrentAccounts(spark, output)
    progress = IngestProgress(spark, output, source, [ACCOUNTS])
    quarters = list_landing_periods(
        progress.waiting(), truncating_div(utc_month("landed_ts"), 3)
    )
    for cutoff_ts in [*(last_ts for last_ts, _ in quarters[:-1]), END_OF_TIME]:
        for batch, records in progress.runs(
            accounts.table.batches(), itemgetter(ACCOUNTS), cutoff_ts
        ):
            accounts.apply(batch, records)
    return accounts.read()
