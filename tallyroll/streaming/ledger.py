"""Streaming jobs that maintain the ledger, current balances and resolved links."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.functions.time import DAY_MS
from tallyroll.operators.incremental import (
    CLAIMS_SCHEMA,
    LedgerStore,
    extract_key_claims,
    ledger_facts,
    span,
)
from tallyroll.operators.joins import skew_join
from tallyroll.operators.ownership import BUSINESS_KEY
from tallyroll.operators.records import INSTRUMENT_ID_COLUMNS, last_non_null, union_all
from tallyroll.operators.series import Series
from tallyroll.operators.state import get_instrument_writes
from tallyroll.operators.steps import first_non_null_after, last_non_null_before
from tallyroll.operators.transactions import ledger_columns
from tallyroll.sources.feeds import INSTRUMENT_FEEDS
from tallyroll.sources.layout import TableLayout
from tallyroll.sources.logs import money_type
from tallyroll.sources.tables import BatchTable, KeyedTable
from tallyroll.sources.workspace import materialize, resolve_output_folder
from tallyroll.streaming.runner import CATCH_UP, Pace, run_stream, stream_logs

MATCH_WINDOW_MS = DAY_MS


def stream_ledger(
    spark: SparkSession, source: str, output: str | None = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Update the ledger incrementally, correcting it when changes, links or creates arrive late.

    A late change also corrects the amount of the following change, and a late link backfills the
    instrument's full history. After each batch, the stored ledger matches a full recomputation
    over all records received so far.
    """
    output = resolve_output_folder(spark, source, output)
    logs = stream_logs(spark, source, pace)
    ledger_store = LedgerStore(spark, output, money_type(logs))

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        ledger_store.apply(batch_id, materialize(batch_df))

    run_stream(ledger_facts(logs), output, pace, process_batch)
    return ledger_store.table.read().select("account_type", "seq", *ledger_columns())


def stream_current_balances(
    spark: SparkSession, source: str, output: str | None = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Maintain a table of each instrument's latest value and status.

    The state is one row per instrument, with each field taken from the latest record that set it.
    Duplicates and late records therefore need no special handling.
    """
    output = resolve_output_folder(spark, source, output)
    logs = stream_logs(spark, source, pace, *INSTRUMENT_FEEDS)
    balances_table = KeyedTable(
        spark,
        f"{output}/balances",
        f"account_type string, bank_acc_id string, value {money_type(logs)}, value_ts bigint, "
        "status string, last_ts bigint",
        key=INSTRUMENT_ID_COLUMNS,
    )
    latest_df = (
        get_instrument_writes(logs)
        .groupBy(*INSTRUMENT_ID_COLUMNS)
        .agg(
            last_non_null("value").alias("value"),
            F.max(F.when(F.col("value").isNotNull(), F.col("ts"))).alias("value_ts"),
            last_non_null("status").alias("status"),
            F.max("ts").alias("last_ts"),
        )
    )
    # Spark only commits state when the rows are consumed, so materialize even a replayed batch.
    run_stream(
        latest_df,
        output,
        pace,
        lambda batch_id, df: balances_table.upsert(batch_id, materialize(df)),
    )
    return balances_table.read()


def stream_link_resolution(
    spark: SparkSession, source: str, output: str | None = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Match each link to the nearest create record with the same key within one day, if any.

    A link is rematched whenever a create within its match window arrives, however late.
    """
    output = resolve_output_folder(spark, source, output)
    claims_table = BatchTable(
        spark, f"{output}/claims", CLAIMS_SCHEMA, TableLayout(time="ts")
    )
    links_table = KeyedTable(
        spark,
        f"{output}/links",
        "account_type string, seq bigint, accountId string, instrument_key string, "
        "link_ts bigint, bank_acc_id string, create_ts bigint",
        key=["seq", "account_type"],
    )

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        claims_df = incoming_df = claims_table.append(batch_id, batch_df.distinct())
        if claims_table.batches(before=batch_id):
            claims_df = _get_rows_to_rematch(
                claims_table.read(before=batch_id + 1), incoming_df
            )
        links_table.upsert(batch_id, _match_links(claims_df))

    run_stream(
        extract_key_claims(stream_logs(spark, source, pace)),
        output,
        pace,
        process_batch,
    )
    return links_table.read()


def _get_rows_to_rematch(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the links that incoming rows may affect, along with their candidate creates.

    Affected links are within one match window of the incoming rows, so candidates are within two.
    """
    ts = F.col("ts")
    in_range_df = stored_df.where(
        ts.between(*span(incoming_df, "ts", 2 * MATCH_WINDOW_MS))
    )
    bounds_df = incoming_df.groupBy(*BUSINESS_KEY).agg(
        F.min(ts).alias("first"), F.max(ts).alias("last")
    )
    margin_ms = F.when(F.col("accountId").isNull(), 2).otherwise(1) * MATCH_WINDOW_MS
    return skew_join(in_range_df, bounds_df, BUSINESS_KEY).where(
        ts.between(F.col("first") - margin_ms, F.col("last") + margin_ms)
    )


def _match_links(claims_df: DataFrame) -> DataFrame:
    """Match each link to the nearer of its previous and next creates, within the match window."""
    is_link = F.col("accountId").isNotNull()
    links_df = (
        claims_df.where(is_link)
        .select(*BUSINESS_KEY, "ts", "seq", "accountId")
        .distinct()
    )
    creates_df = (
        claims_df.where(~is_link)
        .groupBy(*BUSINESS_KEY, "ts")
        .agg(
            F.min(F.struct("seq", "bank_acc_id", F.col("ts").alias("create_ts"))).alias(
                "create"
            )
        )
    )

    def build_candidate(direction: str) -> Column:
        distance = F.abs(F.col(f"{direction}.create_ts") - F.col("ts"))
        candidate = F.struct(
            distance.alias("distance"), F.col(direction).alias("create")
        )
        return F.when(distance <= MATCH_WINDOW_MS, candidate)

    return (
        Series.of(union_all([links_df, creates_df]), BUSINESS_KEY, ["ts", "seq"])
        .scan(
            before=last_non_null_before("create"), after=first_non_null_after("create")
        )
        .where(is_link)
        .with_columns(
            nearest=F.least(build_candidate("before"), build_candidate("after"))[
                "create"
            ]
        )
        .select(
            *BUSINESS_KEY,
            "seq",
            "accountId",
            F.col("ts").alias("link_ts"),
            "nearest.bank_acc_id",
            "nearest.create_ts",
        )
    )
