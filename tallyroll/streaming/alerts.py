"""Streaming jobs that maintain alert tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.functions.numbers import floor_to, or_zero
from tallyroll.functions.time import DAY_MS, MINUTE_MS
from tallyroll.operators.arrivals import is_late_arrival
from tallyroll.operators.incremental import (
    TransactionStore,
    span,
    store_and_load_history,
)
from tallyroll.operators.joins import salted_join, skew_join
from tallyroll.operators.records import (
    RECORD_ORDER,
    assigned_value,
    is_create,
    filter_logs,
)
from tallyroll.operators.transactions import get_changes
from tallyroll.sources.feeds import CARDS, SAVINGS
from tallyroll.sources.layout import TableLayout
from tallyroll.sources.logs import money_type
from tallyroll.sources.tables import (
    DELETED_COLUMN,
    NEW_KEY_COLUMN,
    BatchTable,
    KeyedTable,
)
from tallyroll.sources.workspace import materialize, resolve_output_folder
from tallyroll.streaming.runner import CATCH_UP, Pace, run_stream, stream_logs

WINDOW_MS = 10 * MINUTE_MS
SLIDE_MS = 5 * MINUTE_MS
ALERT_MIN_CHANGES = 8

ACTIVATION_WINDOW_MS = 7 * DAY_MS


def stream_velocity_alerts(
    spark: SparkSession, source: str, output: str | None = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Alert when a card changes at least eight times within a ten-minute sliding window.

    Each batch recomputes the windows affected by its changes, so duplicates and late changes need
    no special handling.
    """
    logs = stream_logs(spark, source, pace, CARDS)
    output = resolve_output_folder(spark, source, output)
    amount_type = money_type(logs)
    change_schema = f"bank_acc_id string, ts bigint, seq bigint, value {amount_type}"
    changes_table = BatchTable(
        spark, f"{output}/changes", change_schema, TableLayout(time="ts")
    )
    alerts_table = KeyedTable(
        spark,
        f"{output}/alerts",
        f"bank_acc_id string, window_start bigint, n_changes bigint, value_range {amount_type}",
        key=["bank_acc_id", "window_start"],
    )

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        changes_df = incoming_df = changes_table.append(batch_id, batch_df)
        if changes_table.batches(before=batch_id):
            is_in_range = F.col("ts").between(*span(incoming_df, "ts", WINDOW_MS))
            changes_df = changes_table.read(before=batch_id + 1).where(is_in_range)
            candidates_df = _explode_windows(incoming_df)
        else:
            candidates_df = _explode_windows(_find_candidate_slides(incoming_df))
        windows_df = materialize(candidates_df.select(alerts_table.key).distinct())
        window_changes_df = salted_join(
            _explode_windows(changes_df), windows_df, alerts_table.key, "semi"
        )
        alerts_table.upsert(batch_id, _find_alert_windows(window_changes_df))

    run_stream(get_changes(logs), output, pace, process_batch)
    return alerts_table.read()


def stream_overdraft_alerts(
    spark: SparkSession, source: str, output: str | None = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Alert when a savings balance falls below zero and when it recovers, in event-time order.

    Changes that landed over a day late are ignored. Any other out-of-order change can raise an
    alert or retract the alert of the following change.
    """
    on_time_logs = filter_logs(
        stream_logs(spark, source, pace, SAVINGS), ~is_late_arrival()
    )
    output = resolve_output_folder(spark, source, output)
    amount_type = money_type(on_time_logs)
    transaction_store = TransactionStore(spark, output, amount_type)
    alerts_table = KeyedTable(
        spark,
        f"{output}/alerts",
        "seq bigint, bank_acc_id string, ts bigint, alert string, "
        f"previous_balance {amount_type}, balance {amount_type}",
        key=["seq"],
    )
    previous_balance = or_zero("previous_value")
    balance = F.col("value")
    crosses_zero = (previous_balance < 0) != (balance < 0)

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        updates_df = transaction_store.apply(
            batch_id, materialize(batch_df)
        ).withColumns(
            {
                "alert": F.when(balance < 0, "overdrawn").otherwise("recovered"),
                "previous_balance": previous_balance,
                "balance": balance,
                DELETED_COLUMN: ~crosses_zero,
            }
        )
        alerts_table.upsert(
            batch_id, updates_df.where(crosses_zero | ~F.col(NEW_KEY_COLUMN))
        )

    run_stream(get_changes(on_time_logs), output, pace, process_batch)
    return alerts_table.read()


def stream_activation_timeouts(
    spark: SparkSession, source: str, output: str | None = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Report the cards that were created as pending and not activated within seven days.

    Deadlines are compared with the latest event time in the stream. A late create or activation
    event updates the card's row, so a timeout can be retracted.
    """
    output = resolve_output_folder(spark, source, output)
    event_time_table = BatchTable(spark, f"{output}/clock", "ts bigint")
    events_table = BatchTable(
        spark,
        f"{output}/signals",
        "bank_acc_id string, op string, ts bigint, seq bigint, status string",
        TableLayout(["bank_acc_id"]),
    )
    watch_list_table = KeyedTable(
        spark,
        f"{output}/watched",
        "bank_acc_id string, created_ts bigint, deadline_ts bigint, activated_ts bigint",
        key=["bank_acc_id"],
    )

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        is_create_or_activation = is_create() | (F.col("status") == "ACTIVE")
        history_df = store_and_load_history(
            events_table, batch_id, batch_df.where(is_create_or_activation).distinct()
        )
        watch_list_table.upsert(batch_id, _build_watch_list(history_df))
        event_time_table.append(batch_id, batch_df.agg(F.max("ts").alias("ts")))

    stream_df = stream_logs(spark, source, pace, CARDS)[CARDS].select(
        F.col("id").alias("bank_acc_id"),
        "op",
        *RECORD_ORDER,
        assigned_value(CARDS, "status").alias("status"),
    )
    run_stream(stream_df, output, pace, process_batch)
    return watch_list_table.read().where(
        F.col("deadline_ts") < event_time_table.read().agg(F.max("ts")).scalar()
    )


def _explode_windows(df: DataFrame) -> DataFrame:
    """Explode each row into one row per sliding window that contains it."""
    window_starts = (
        floor_to("ts", SLIDE_MS) - offset for offset in range(0, WINDOW_MS, SLIDE_MS)
    )
    return df.withColumn("window_start", F.explode(F.array(*window_starts)))


def _find_candidate_slides(df: DataFrame) -> DataFrame:
    """Return the slide intervals that reach their proportional share of the alert threshold.

    Few intervals qualify, and the initial backfill only evaluates the windows that contain one.
    """
    counts_df = df.groupBy("bank_acc_id", floor_to("ts", SLIDE_MS).alias("ts")).count()
    return counts_df.where(F.col("count") * WINDOW_MS >= ALERT_MIN_CHANGES * SLIDE_MS)


def _find_alert_windows(df: DataFrame) -> DataFrame:
    n_changes = F.count_distinct("seq")
    value_range = F.max("value") - F.min("value")
    return (
        df.groupBy("bank_acc_id", "window_start")
        .agg(n_changes.alias("n_changes"), value_range.alias("value_range"))
        .where(F.col("n_changes") >= ALERT_MIN_CHANGES)
    )


def _build_watch_list(events_df: DataFrame) -> DataFrame:
    """Return one row per created card, with its activation deadline.

    Cards that were activated on time or were not created as pending are marked as deleted.
    """
    card_key = ["bank_acc_id"]
    created_df = (
        events_df.where(is_create())
        .groupBy(*card_key)
        .agg(F.min(F.struct(*RECORD_ORDER, "status")).alias("create"))
        .withColumn("created_ts", F.col("create.ts"))
    )
    activated_df = (
        skew_join(events_df.where(F.col("status") == "ACTIVE"), created_df, card_key)
        .where(F.col("ts") >= F.col("created_ts"))
        .groupBy(*card_key)
        .agg(F.min("ts").alias("activated_ts"))
    )
    deadline = F.col("created_ts") + ACTIVATION_WINDOW_MS
    is_on_time = F.coalesce(F.col("activated_ts") <= deadline, F.lit(False))
    return created_df.join(activated_df, card_key, "left").withColumns(
        {
            "deadline_ts": deadline,
            DELETED_COLUMN: is_on_time | ~F.col("create.status").eqNullSafe("PENDING"),
        }
    )
