"""SCD Type 2 history tables and a field-level audit trail."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.functions.numbers import null_if_non_finite
from tallyroll.operators.records import (
    RECORD_ORDER,
    assigned_value,
    feed_name,
    is_update,
    plan_account_segments,
    union_all,
    filter_writes,
)
from tallyroll.operators.series import Series
from tallyroll.operators.state import (
    ACCOUNT_STATE_COLUMNS,
    INSTRUMENT_STATE_COLUMNS,
    get_account_writes,
    get_instrument_writes,
    build_scd2_history,
)
from tallyroll.operators.steps import last_non_null_before
from tallyroll.operators.transactions import build_instrument_series
from tallyroll.sources.exports import export
from tallyroll.sources.feeds import ACCOUNTS, INSTRUMENT_FEEDS, RATE_FIELD, Feed
from tallyroll.sources.logs import read_log, read_logs
from tallyroll.sources.workspace import resolve_output_folder, tidy


@tidy
def account_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of every account, with full state and validity periods.

    Updates contain only the fields they set, so point-in-time queries need this table rather than
    the log. A record that changes nothing creates no version, and the current version has a null
    ``valid_to``.
    """
    output = resolve_output_folder(spark, source, output)
    log = read_log(spark, source, ACCOUNTS)
    series = Series.over(
        get_account_writes(log), plan_account_segments(log), copies="seq"
    )
    return export(build_scd2_history(series, ACCOUNT_STATE_COLUMNS), output)


@tidy
def instrument_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of every card and savings account.

    Both types share one table: ``value`` is the credit used or the balance, and fields that do not
    apply to a type are null. Unlike the ledger, this includes values set by create records.
    """
    output = resolve_output_folder(spark, source, output)
    logs = read_logs(spark, source, *INSTRUMENT_FEEDS)
    series = build_instrument_series(logs, get_instrument_writes(logs))
    return export(build_scd2_history(series, INSTRUMENT_STATE_COLUMNS), output)


def field_change_audit(spark: SparkSession, source: str) -> DataFrame:
    """List every change to contact details, links, status or rate, with its old and new value.

    Returns one row per update and changed field, even if only the case or whitespace differs.
    Running balances are covered by the ledger. Rates are compared numerically and formatted to
    four decimal places.
    """
    field_writes = union_all(
        filter_writes(log).select(
            feed_name(feed), "id", "op", *RECORD_ORDER, _explode_audited_fields(feed)
        )
        for feed, log in read_logs(spark, source).items()
    ).where(F.col("new").isNotNull())
    return (
        Series.of(field_writes, ["id", "feed", "field"], RECORD_ORDER, copies="seq")
        .scan(old=last_non_null_before("new"))
        .where(is_update() & ~F.col("new").eqNullSafe(F.col("old")))
        .select(
            "feed",
            "seq",
            "field",
            "id",
            "ts",
            _format_setting("old"),
            _format_setting("new"),
        )
    )


def _explode_audited_fields(feed: Feed) -> Column:
    """Explode the updatable fields, except the running balance, into (field, new) rows."""

    def build_value_struct(field: str) -> Column:
        text = F.lit(None).cast("string")
        rate = F.lit(None).cast("double")
        if field == RATE_FIELD:
            value = rate = null_if_non_finite(assigned_value(feed, field))
        else:
            value = text = assigned_value(feed, field)
        return F.when(
            value.isNotNull(), F.struct(text.alias("text"), rate.alias("rate"))
        )

    fields = [field for field in feed.set_fields if field != feed.value_field]
    values_by_field = F.map_from_arrays(
        F.lit(fields), F.array(*map(build_value_struct, fields))
    )
    return F.explode(values_by_field).alias("field", "new")


def _format_setting(column: str) -> Column:
    rate = F.col(f"{column}.rate")
    formatted_rate = F.when(rate.isNotNull(), F.format_string("%.4f", F.round(rate, 4)))
    return F.coalesce(f"{column}.text", formatted_rate).alias(f"{column}_value")
