"""Load the logs into a star schema with two SCD Type 2 dimensions and a transaction fact table."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.functions.time import END_OF_TIME
from tallyroll.operators.joins import skew_join
from tallyroll.operators.ownership import owners
from tallyroll.operators.records import (
    INSTRUMENT_ID_COLUMNS,
    RECORD_ORDER,
    instrument,
    get_instrument_logs,
    plan_account_segments,
    union_all,
)
from tallyroll.operators.series import Series
from tallyroll.operators.state import (
    get_account_writes,
    get_instrument_writes,
    build_scd2_history,
)
from tallyroll.operators.steps import forward_fill
from tallyroll.operators.transactions import (
    LEDGER_KEY,
    get_changes,
    build_instrument_series,
    transaction_time,
    with_amounts,
)
from tallyroll.session import run_concurrently
from tallyroll.sources.exports import export
from tallyroll.sources.feeds import ACCOUNTS, RATE_FIELD
from tallyroll.sources.logs import Logs, read_logs
from tallyroll.sources.workspace import materialize, resolve_output_folder, tidy


class Dimension(NamedTuple):
    """A dimension's name, natural key columns (``subject``) and tracked attributes."""

    name: str
    subject: Sequence[str]
    tracked: Sequence[str]

    @property
    def key(self) -> str:
        """The name of the surrogate key column."""
        return f"{self.name}_key"

    def surrogate(self) -> Column:
        """Hash the natural key and version into a surrogate key that is stable across loads."""
        return F.unhex(
            F.sha2(F.to_json(F.struct(*self.subject, "version")), 224)
        ).alias(self.key)


ACCOUNT_DIMENSION = Dimension(
    "account", ["accountId"], ["name", "address", "email", "phone_number"]
)
INSTRUMENT_DIMENSION = Dimension(
    "instrument", INSTRUMENT_ID_COLUMNS, ["status", "monthly_limit", RATE_FIELD]
)


@tidy
def warehouse_star_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load ``dim_account``, ``dim_instrument`` and ``fact_transaction`` from the logs.

    Each fact is a ledger row with the surrogate keys of the versions valid at its transaction
    time. Every natural key has a placeholder version 0, valid from the minimum timestamp, so no
    fact is dropped. The load fails unless each fact matches exactly one row per dimension.
    Returns the facts joined with their dimension attributes.
    """
    output = resolve_output_folder(spark, source, output)
    logs = read_logs(spark, source)
    dim_account, dim_instrument, ownership = run_concurrently(
        spark,
        lambda: export(_build_account_versions(logs), f"{output}/dim_account"),
        lambda: export(_build_instrument_versions(logs), f"{output}/dim_instrument"),
        lambda: materialize(owners(logs)),
    )
    keyed_ledger = _with_account_key(
        _ledger_with_instrument_key(logs, dim_instrument, ownership), dim_account
    )
    enriched = facts = export(keyed_ledger, f"{output}/fact_transaction")

    # Join accounts last to avoid shuffling names and addresses with the facts.
    dim_tables = (
        (dim_instrument, INSTRUMENT_DIMENSION),
        (dim_account, ACCOUNT_DIMENSION),
    )
    run_concurrently(
        spark,
        *(partial(require_one_match, facts, table, d.key) for table, d in dim_tables),
    )
    for table, dimension in dim_tables:
        version = F.col("version").alias(f"{dimension.name}_version")
        attributes = table.select(dimension.key, version, *dimension.tracked)
        enriched = skew_join(enriched, attributes, [dimension.key])
    dim_columns = (
        "account_version",
        "instrument_version",
        "name",
        "address",
        *INSTRUMENT_DIMENSION.tracked,
    )
    return enriched.select(
        *LEDGER_KEY, "bank_acc_id", "transaction_time", "amount", *dim_columns
    )


def require_one_match(facts: DataFrame, table: DataFrame, key: str) -> None:
    """Raise ``ValueError`` unless every fact matches exactly one row in the dimension table."""
    match_counts = (
        facts.select(key).distinct().join(table.groupBy(key).count(), key, "left")
    )
    if n_invalid := match_counts.where("count IS DISTINCT FROM 1").count():
        raise ValueError(
            f"{n_invalid} values of {key} do not have exactly one dimension row"
        )


def _build_account_versions(logs: Logs) -> DataFrame:
    log = logs[ACCOUNTS]
    series = Series.over(
        get_account_writes(log), plan_account_segments(log), copies="seq"
    )
    return _build_versions_from_zero(
        series, log.select(F.col("id").alias("accountId")), ACCOUNT_DIMENSION
    )


def _build_instrument_versions(logs: Logs) -> DataFrame:
    writes = get_instrument_writes(logs).select(
        *INSTRUMENT_ID_COLUMNS, *RECORD_ORDER, *INSTRUMENT_DIMENSION.tracked
    )
    tracked_writes = writes.where(
        " OR ".join(f"{field} IS NOT NULL" for field in INSTRUMENT_DIMENSION.tracked)
    )
    natural_keys = union_all(
        log.select(instrument(feed)) for feed, log in get_instrument_logs(logs)
    )
    series = Series.of(
        tracked_writes, INSTRUMENT_ID_COLUMNS, RECORD_ORDER, copies="seq"
    )
    return _build_versions_from_zero(series, natural_keys, INSTRUMENT_DIMENSION)


def _build_versions_from_zero(
    series: Series, natural_keys: DataFrame, dimension: Dimension
) -> DataFrame:
    history = materialize(build_scd2_history(series, dimension.tracked))
    first_versions = history.where("version = 1").selectExpr(
        *dimension.subject, "valid_from AS valid_to"
    )
    placeholders = natural_keys.distinct().join(
        first_versions, list(dimension.subject), "left"
    )
    version_zero = placeholders.withColumns(
        {"version": F.lit(0), "valid_from": F.lit(-END_OF_TIME - 1)}
    )
    return union_all([history, version_zero]).select(
        dimension.surrogate(), *history.columns
    )


def _get_version_starts(
    table: DataFrame, dimension: Dimension, time_column: str
) -> DataFrame:
    """Return the latest version's surrogate key, as ``begun``, per natural key and start time."""
    effective_versions = table.where("valid_to IS DISTINCT FROM valid_from")
    start_exprs = (f"valid_from AS {time_column}", f"{dimension.key} AS begun")
    return effective_versions.selectExpr(*dimension.subject, *start_exprs)


def _ledger_with_instrument_key(
    logs: Logs, dim_instrument: DataFrame, ownership: DataFrame
) -> DataFrame:
    """Compute ledger amounts and look up instrument surrogate keys in a single pass.

    Version rows have a null ``seq``, so they sort before changes with the same timestamp.
    """
    events = union_all(
        [
            get_changes(logs),
            _get_version_starts(dim_instrument, INSTRUMENT_DIMENSION, "ts"),
        ]
    )
    return (
        with_amounts(
            build_instrument_series(logs, events),
            **{INSTRUMENT_DIMENSION.key: forward_fill("begun")},
        )
        .where(F.col("value").isNotNull())
        .join(ownership)
        .select(
            *LEDGER_KEY,
            "bank_acc_id",
            transaction_time(),
            "amount",
            INSTRUMENT_DIMENSION.key,
        )
    )


def _with_account_key(facts: DataFrame, dim_account: DataFrame) -> DataFrame:
    """Add the account surrogate key to each fact with an as-of join (union and forward fill)."""
    events = union_all(
        [facts, _get_version_starts(dim_account, ACCOUNT_DIMENSION, "transaction_time")]
    )
    return (
        Series.of(events, ACCOUNT_DIMENSION.subject, ["transaction_time", "seq"])
        .scan(**{ACCOUNT_DIMENSION.key: forward_fill("begun")})
        .where(F.col("begun").isNull())
        .select(*facts.columns, ACCOUNT_DIMENSION.key)
    )
