"""Incremental sessionization of card activity, where late changes can extend or merge sessions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.functions.time import MINUTE_MS
from tallyroll.operators.incremental import DeduplicationStore, span
from tallyroll.operators.joins import skew_join
from tallyroll.operators.records import union_all
from tallyroll.operators.segments import SegmentPlan
from tallyroll.operators.series import Series
from tallyroll.operators.steps import forward_fill, max_before
from tallyroll.operators.transactions import get_changes
from tallyroll.sources.feeds import CARDS
from tallyroll.sources.layout import TableLayout
from tallyroll.sources.logs import money_type
from tallyroll.sources.tables import DELETED_COLUMN, NEW_KEY_COLUMN, KeyedTable
from tallyroll.sources.workspace import materialize, resolve_output_folder
from tallyroll.streaming.runner import CATCH_UP, Pace, run_stream, stream_logs

SESSION_GAP_MS = 30 * MINUTE_MS


def stream_card_sessions(
    spark: SparkSession, source: str, output: str | None = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Group each card's changes into sessions separated by more than 30 minutes of inactivity.

    Spark's built-in session windows either drop late rows or rewrite every session in every batch,
    and process all of a card's rows in one task. This job instead merges each batch into the
    stored sessions it affects.
    """
    logs = stream_logs(spark, source, pace, CARDS)
    output = resolve_output_folder(spark, source, output)
    amount_type = money_type(logs)
    change_schema = f"bank_acc_id string, ts bigint, seq bigint, landed_ts bigint, value {amount_type}"
    dedup_store = DeduplicationStore(spark, output, change_schema, key=["seq"])
    sessions_table = KeyedTable(
        spark,
        f"{output}/sessions",
        "bank_acc_id string, start_ts bigint, end_ts bigint, n_changes bigint, "
        f"peak_value {amount_type}, closing_value {amount_type}, closing_seq bigint",
        key=["bank_acc_id", "start_ts"],
        layout=TableLayout(time="start_ts"),
    )

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        incoming_df = dedup_store.receive(batch_id, batch_df)
        stored_df = sessions_table.read(before=batch_id).withColumn(
            "stored", F.lit(True)
        )
        if sessions_table.batches(before=batch_id):
            stored_df = materialize(_get_affected_sessions(stored_df, incoming_df))
        sessions_table.upsert(
            batch_id,
            _merge_sessions(union_all([stored_df, _changes_to_sessions(incoming_df)])),
        )

    run_stream(get_changes(logs, "landed_ts"), output, pace, process_batch)
    return sessions_table.read().drop("closing_seq")


def _get_affected_sessions(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the stored sessions that incoming changes for the same card may extend."""

    def overlaps(range_start: Column | int, range_end: Column | int) -> Column:
        return (F.col("end_ts") >= range_start) & (F.col("start_ts") <= range_end)

    in_range_df = stored_df.where(overlaps(*span(incoming_df, "ts", SESSION_GAP_MS)))
    bounds_df = incoming_df.groupBy("bank_acc_id").agg(
        (F.min("ts") - SESSION_GAP_MS).alias("first"),
        (F.max("ts") + SESSION_GAP_MS).alias("last"),
    )
    candidates_df = skew_join(in_range_df, bounds_df, ["bank_acc_id"])
    return candidates_df.where(overlaps(F.col("first"), F.col("last"))).select(
        stored_df.columns
    )


def _changes_to_sessions(changes_df: DataFrame) -> DataFrame:
    ts, value = F.col("ts"), F.col("value")
    return changes_df.select(
        "bank_acc_id",
        ts.alias("start_ts"),
        ts.alias("end_ts"),
        F.lit(1).alias("n_changes"),
        value.alias("peak_value"),
        value.alias("closing_value"),
        F.col("seq").alias("closing_seq"),
    )


def _merge_sessions(sessions_df: DataFrame) -> DataFrame:
    """Merge sessions within the session gap, and tombstone stored ones whose start time changes."""
    start_ts = F.col("start_ts")
    merged_start_ts = F.col("session")
    is_within_gap = F.coalesce(
        start_ts - F.col("reached") <= SESSION_GAP_MS, F.lit(False)
    )
    is_superseded = F.col("stored") & (start_ts != merged_start_ts)
    target_starts = F.when(is_superseded, F.array(merged_start_ts, start_ts)).otherwise(
        F.array(merged_start_ts)
    )
    segment_plan = SegmentPlan.measure(
        sessions_df, ["bank_acc_id"], ["start_ts", "closing_seq"]
    )
    return (
        Series.over(sessions_df, segment_plan, copies="closing_seq")
        .scan(reached=max_before("end_ts"))
        .scan(session=forward_fill(F.when(~is_within_gap, start_ts)))
        .frame()
        .withColumn("start_ts", F.explode(target_starts))
        .groupBy(
            "bank_acc_id", start_ts, (start_ts != merged_start_ts).alias(DELETED_COLUMN)
        )
        .agg(
            F.sum("n_changes").alias("n_changes"),
            F.max("peak_value").alias("peak_value"),
            F.max(F.struct("end_ts", "closing_seq", "closing_value")).alias("closing"),
            (F.count("stored") == 0).alias(NEW_KEY_COLUMN),
        )
        .select("*", "closing.*")
    )
