"""An incremental ledger that accepts out-of-order records and rewrites only the affected rows.

Each step reads its tables as of the start of the batch and writes one batch of its own, so
replaying a batch is idempotent, whether the previous attempt completed or failed partway.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.functions.sieve import BloomFilter
from tallyroll.functions.time import END_OF_TIME
from tallyroll.operators.joins import fan_out_join, salted_join, skew_join
from tallyroll.operators.ownership import (
    BUSINESS_KEY,
    OWNERSHIP_KEY,
    get_business_keys,
    get_instrument_links,
    resolve_links,
)
from tallyroll.operators.records import (
    INSTRUMENT_ID_COLUMNS,
    RECORD_ORDER,
    instrument,
    get_instrument_logs,
    is_create,
    union_all,
)
from tallyroll.operators.series import Series
from tallyroll.operators.transactions import amount, changed_value
from tallyroll.session import run_concurrently
from tallyroll.sources.feeds import ACCOUNTS
from tallyroll.sources.layout import TableLayout
from tallyroll.sources.logs import Logs
from tallyroll.sources.tables import NEW_KEY_COLUMN, BatchTable, KeyedTable
from tallyroll.sources.workspace import materialize

INSTRUMENT_SCHEMA = "account_type string, bank_acc_id string"
OWNERS_SCHEMA = f"{INSTRUMENT_SCHEMA}, accountId string"
CLAIMS_SCHEMA = (
    f"{OWNERS_SCHEMA}, instrument_key string, ts bigint, seq bigint, landed_ts bigint"
)


def extract_key_claims(logs: Logs) -> DataFrame:
    """Return all business key claims: links (with accountId) and creates (with bank_acc_id)."""
    return union_all([get_instrument_links(logs[ACCOUNTS]), get_business_keys(logs)])


def ledger_facts(logs: Logs) -> DataFrame:
    """Return key claims and value changes (non-null ``value``), scanning each log once."""
    records = union_all(
        log.select(
            *instrument(feed),
            *RECORD_ORDER,
            "landed_ts",
            F.when(is_create(), F.col(f"data.{feed.key_field}")).alias(
                "instrument_key"
            ),
            changed_value(feed).alias("value"),
        )
        for feed, log in get_instrument_logs(logs)
    )
    is_claim_or_change = (F.col("instrument_key") != "") | F.col("value").isNotNull()
    return union_all(
        [get_instrument_links(logs[ACCOUNTS]), records.where(is_claim_or_change)]
    )


def span(df: DataFrame, column: str, margin: int = 0) -> tuple[int | None, int | None]:
    """Return a column's (min, max) widened by ``margin``, for use in file-skipping filters."""
    return tuple(df.agg(F.min(column) - margin, F.max(column) + margin).first())


class DeduplicationStore:
    """Stores every row a stream delivers to detect duplicates, however late they arrive.

    A state store would have to retain every record indefinitely. This uses a Parquet table
    instead, and each batch reads only the files that overlap its landing time range.
    """

    def __init__(
        self, spark: SparkSession, base_path: str, schema: str, key: Sequence[str]
    ):
        self.table = BatchTable(
            spark, f"{base_path}/inbox", schema, TableLayout(time="landed_ts")
        )
        self.key = list(key)

    def receive(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Store a batch and return its rows, deduplicated against earlier batches."""
        incoming = self.table.append(batch_id, df)
        if not self.table.batches(before=batch_id):
            return incoming
        in_range = F.col("landed_ts").between(*span(incoming, "landed_ts"))
        seen_keys = (
            self.table.read(before=batch_id).where(in_range).select(self.key).distinct()
        )
        return materialize(salted_join(incoming, seen_keys, self.key, "anti"))


class TransactionStore:
    """Stores every value change seen so far, along with the previous value."""

    def __init__(self, spark: SparkSession, base_path: str, money_type: str):
        self._transactions = KeyedTable(
            spark,
            f"{base_path}/transactions",
            f"{INSTRUMENT_SCHEMA}, ts bigint, seq bigint, value {money_type}, previous_value {money_type}",
            key=["seq", "account_type"],
            layout=TableLayout(INSTRUMENT_ID_COLUMNS, time="ts"),
        )
        # The earliest timestamp and latest change for each instrument.
        self._instruments = KeyedTable(
            spark,
            f"{base_path}/instruments",
            f"{INSTRUMENT_SCHEMA}, first_ts bigint, "
            f"last struct<ts: bigint, seq: bigint, value: {money_type}>",
            key=INSTRUMENT_ID_COLUMNS,
            layout=TableLayout(INSTRUMENT_ID_COLUMNS),
        )

    def apply(self, batch_id: int, changes: DataFrame) -> DataFrame:
        """Upsert incoming changes and return the new rows and those whose previous value changed.

        Each instrument's history is read and re-sorted only from its earliest incoming change
        onward. A stored change sorts before its duplicate, so the duplicate is the one dropped.
        """
        df = changes.withColumns(
            {NEW_KEY_COLUMN: F.lit(True), "stored_previous": F.lit(None)}
        )
        start_times = changes.groupBy(*INSTRUMENT_ID_COLUMNS).agg(
            F.min("ts").alias("revised_from")
        )
        affected = start_times.join(
            self._instruments.look_up(changes, batch_id), list(INSTRUMENT_ID_COLUMNS)
        )
        if self._instruments.batches(before=batch_id):
            affected = materialize(affected)
            df = union_all([df, self._tails(batch_id, affected)])

        previous_changed = ~F.col("previous_value").eqNullSafe(F.col("stored_previous"))
        series = Series.lagged(
            df,
            INSTRUMENT_ID_COLUMNS,
            [*RECORD_ORDER, NEW_KEY_COLUMN],
            ["value"],
            copies="seq",
        )
        updates = series.where(F.col(NEW_KEY_COLUMN) | previous_changed).frame()
        upserted = self._transactions.upsert(batch_id, updates)
        self._instruments.upsert(batch_id, _get_history_endpoints(affected, upserted))
        return upserted

    def histories(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Join each row to all transactions of its instrument, up to and including this batch."""
        stored = self._transactions.read(before=batch_id + 1)
        if self._transactions.batches(before=batch_id):
            instruments = self._instruments.look_up(df, batch_id + 1)
            endpoints = skew_join(instruments, df, INSTRUMENT_ID_COLUMNS, "semi")
            bloom_filter = BloomFilter(df, INSTRUMENT_ID_COLUMNS)
            stored = self._transactions.look_up(
                endpoints, batch_id + 1, since="first_ts", sieve=bloom_filter
            )
        return fan_out_join(stored, df, INSTRUMENT_ID_COLUMNS)

    def _tails(self, batch_id: int, affected: DataFrame) -> DataFrame:
        """Load the stored changes that incoming rows may precede, plus a seed row per instrument.

        A seed row holds the instrument's value before ``revised_from``. It has no previous value,
        stored or recomputed, so it is never treated as an update.
        """
        revised_from = F.col("revised_from")
        out_of_order = affected.where(revised_from <= F.col("last.ts")).drop(
            "first_ts", "last"
        )
        bloom_filter = BloomFilter(out_of_order, INSTRUMENT_ID_COLUMNS)
        stored = self._transactions.look_up(
            out_of_order, batch_id, since="revised_from", sieve=bloom_filter
        )
        to_reprocess = materialize(
            skew_join(stored, out_of_order, INSTRUMENT_ID_COLUMNS)
            .where(F.col("ts") >= revised_from)
            .drop(revised_from)
            .withColumnRenamed("previous_value", "stored_previous")
            .withColumn(NEW_KEY_COLUMN, F.lit(False))
        )

        earliest = F.min(F.struct(*RECORD_ORDER, "stored_previous")).alias("first")
        first_changes = to_reprocess.groupBy(*INSTRUMENT_ID_COLUMNS).agg(earliest)
        seed_value = F.when(F.col("first").isNull(), F.col("last.value"))
        seed_rows = affected.join(
            first_changes, list(INSTRUMENT_ID_COLUMNS), "left"
        ).select(
            *INSTRUMENT_ID_COLUMNS,
            F.lit(-END_OF_TIME).alias("ts"),
            seed_value.otherwise(F.col("first.stored_previous")).alias("value"),
        )
        return union_all([to_reprocess, materialize(seed_rows)])


class OwnershipStore:
    """Stores resolved ownerships, plus the links and creates that later batches may match."""

    def __init__(self, spark: SparkSession, base_path: str):
        self._claims = BatchTable(
            spark, f"{base_path}/claims", CLAIMS_SCHEMA, TableLayout(BUSINESS_KEY)
        )
        self.owners = BatchTable(
            spark,
            f"{base_path}/owners",
            OWNERS_SCHEMA,
            TableLayout(INSTRUMENT_ID_COLUMNS),
        )

    def apply(self, batch_id: int, incoming_claims: DataFrame) -> DataFrame:
        """Store incoming claims and return the newly resolved ownerships."""
        claims = store_and_load_history(
            self._claims, batch_id, incoming_claims.distinct()
        )
        is_link = F.col("accountId").isNotNull()
        resolved = resolve_links(claims.where(is_link), claims.where(~is_link))
        if self.owners.batches(before=batch_id):
            existing_owners = self.owners.look_up(claims.where(~is_link), batch_id)
            resolved = resolved.join(existing_owners, list(OWNERSHIP_KEY), "anti")
        return self.owners.append(batch_id, resolved)


class LedgerStore:
    """Maintains the ledger of all records applied so far, exposed as ``table``."""

    def __init__(self, spark: SparkSession, base_path: str, money_type: str):
        self._owners = OwnershipStore(spark, base_path)
        self._transactions = TransactionStore(spark, base_path, money_type)
        self.table = KeyedTable(
            spark,
            f"{base_path}/ledger",
            "account_type string, seq bigint, accountId string, bank_acc_id string, ts bigint, "
            f"amount {money_type}",
            key=["seq", "account_type", "accountId"],
        )

    def apply(self, batch_id: int, facts: DataFrame) -> None:
        """Apply a materialized batch of :func:`ledger_facts`, ignoring facts already seen.

        Existing owners get the new and corrected transactions; new owners get the full history.
        """
        is_change = F.col("value").isNotNull()
        changes = facts.where(is_change).select(
            *INSTRUMENT_ID_COLUMNS, *RECORD_ORDER, "value"
        )
        new_owners, upserted = run_concurrently(
            facts.sparkSession,
            lambda: self._owners.apply(batch_id, facts.where(~is_change)),
            lambda: self._transactions.apply(batch_id, changes),
        )
        entry_dfs = run_concurrently(
            facts.sparkSession,
            lambda: self._with_earlier_owners(batch_id, upserted),
            lambda: self._transactions.histories(batch_id, new_owners).withColumn(
                NEW_KEY_COLUMN, F.lit(True)
            ),
        )
        self.table.upsert(batch_id, union_all(entry_dfs).select("*", amount()))

    def _with_earlier_owners(self, batch_id: int, transactions: DataFrame) -> DataFrame:
        return fan_out_join(
            transactions,
            self._owners.owners.look_up(transactions, batch_id),
            INSTRUMENT_ID_COLUMNS,
        )


def store_and_load_history(
    table: BatchTable, batch_id: int, df: DataFrame
) -> DataFrame:
    """Append a batch and return it along with earlier rows that share its layout keys."""
    incoming = table.append(batch_id, df)
    keys = table.layout.keys
    if not table.batches(before=batch_id):
        return incoming
    incoming_keys = incoming.select(*keys).distinct()
    history = skew_join(table.look_up(incoming, batch_id), incoming_keys, keys, "semi")
    return incoming.unionByName(materialize(history))


def _get_history_endpoints(
    stored_endpoints: DataFrame, upserted: DataFrame
) -> DataFrame:
    """Return the earliest timestamp and latest change for each updated instrument."""
    batch_endpoints = upserted.groupBy(*INSTRUMENT_ID_COLUMNS).agg(
        F.min("ts").alias("oldest_ts"),
        F.max(F.struct(*RECORD_ORDER, "value")).alias("newest"),
    )
    return batch_endpoints.join(
        stored_endpoints, list(INSTRUMENT_ID_COLUMNS), "left"
    ).withColumns(
        {
            "first_ts": F.least("first_ts", "oldest_ts"),
            "last": F.greatest("last", "newest"),
        }
    )
