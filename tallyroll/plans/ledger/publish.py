"""The main job: build and publish the time-ordered transaction ledger from the three feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.operators.joins import HOT_KEY_THRESHOLD, find_hot_keys
from tallyroll.operators.ownership import owners
from tallyroll.operators.records import INSTRUMENT_ID_COLUMNS, count_instrument_rows
from tallyroll.operators.segments import SegmentPlan
from tallyroll.operators.transactions import (
    get_changes,
    ledger_columns,
    build_transactions,
)
from tallyroll.plans.feeds.delivery import merge_feed_delivery
from tallyroll.sources.exports import export, export_single_csv
from tallyroll.sources.feeds import FEEDS
from tallyroll.sources.files import (
    feed_from_path,
    get_feed_records,
    validate_files,
    read_files,
    get_invalid_files,
)
from tallyroll.sources.logs import Logs, read_logs
from tallyroll.sources.workspace import materialize, resolve_output_folder, tidy

CHANGE_ORDER = ("ts", "bank_acc_id", "seq")
LEDGER_ORDER = (*CHANGE_ORDER, "account_type", "accountId")

# The leading underscore makes ledger readers skip this subfolder of the output.
QUARANTINE_FOLDER = "_quarantine"


def build_ledger(logs: Logs) -> DataFrame:
    """Build the ledger with one row per transaction and owner, sorted by time.

    The sort key defines a total order, so rows that share a hot timestamp can be split across
    partitions. The formatted date is added after the sort to keep it out of the shuffle.

    A global sort computes the whole ledger twice, the first time only to sample range boundaries.
    For large inputs the boundaries are sampled from the raw changes instead, unless an instrument
    has so many owners that the sample would not be representative of the ledger.
    """
    transactions = build_transactions(logs)
    ownership = materialize(owners(logs))
    ledger_rows = transactions.join(ownership)
    if (
        transactions.segments.tasks
        and find_hot_keys(ownership, INSTRUMENT_ID_COLUMNS, HOT_KEY_THRESHOLD).isEmpty()
    ):
        segment_plan = SegmentPlan.measure(
            get_changes(logs), [], CHANGE_ORDER, count_instrument_rows(logs)
        )
        if segment_plan.split:
            return segment_plan.line_up(ledger_rows, LEDGER_ORDER).select(
                *ledger_columns()
            )
    return ledger_rows.orderBy(*LEDGER_ORDER).select(*ledger_columns())


@tidy
def transaction_ledger(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    file_format: str = "csv",
) -> DataFrame:
    """Publish the ledger from the landed logs as time-ordered CSV or Parquet files.

    Each change produces one row per owner of its instrument. The signed amount goes in either
    ``card_used_diff`` or ``balance_diff`` and the other is zero; repayments and withdrawals are
    negative. Instruments never linked to an account produce no rows. Existing output is overwritten.
    """
    output = resolve_output_folder(spark, source, output)
    return export(build_ledger(read_logs(spark, source)), output, file_format)


@tidy
def ledger_single_csv(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the ledger as one sorted CSV file, for consumers that require a single file.

    Timestamp ties are broken by instrument, sequence number, type and owner, so the output is
    byte-identical across runs. Returns the file read back, with each row's position as ``row_no``.
    """
    output = resolve_output_folder(spark, source, output)
    return export_single_csv(build_ledger(read_logs(spark, source)), output)


@tidy
def ledger_from_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Publish the ledger as CSV directly from the three folders of JSON records.

    The file path is used as the sequence number: it breaks timestamp ties, and a record delivered
    under two paths is not deduplicated. Invalid files go to ``_quarantine`` in the output.
    """
    output = resolve_output_folder(spark, source, output)
    feed_files = read_files(spark, source).where(
        feed_from_path(F.col("path")).isNotNull()
    )
    validated_files = validate_files(feed_files)
    logs = {
        feed: get_feed_records(validated_files, feed).withColumnRenamed("path", "seq")
        for feed in FEEDS
    }
    ledger = build_ledger(logs)
    exported = (
        export_single_csv(ledger, output)
        if single_file
        else export(ledger, output, "csv")
    )
    get_invalid_files(validated_files).write.parquet(
        f"{output}/{QUARANTINE_FOLDER}/files"
    )
    return exported.select(ledger.columns)


def delivery_to_ledger(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Run the daily pipeline: merge a delivery of raw files into the logs and publish the ledger.

    Writes the merged ``logs``, including their quarantine, and the ``ledger`` as CSV. Raw files are
    read from ``delivery``, or from the source by default. Redelivering the same files is idempotent.
    """
    output = resolve_output_folder(
        spark, delivery or source, resolve_output_folder(spark, source, output)
    )
    merge_feed_delivery(spark, source, f"{output}/logs", delivery)
    return transaction_ledger(spark, f"{output}/logs", f"{output}/ledger")
