"""Data quality checks for the logs: rule violations, bad links, conflicts, late data and skew."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.functions.time import HOUR_MS, utc_day
from tallyroll.operators.joins import salted_join
from tallyroll.operators.ownership import (
    BUSINESS_KEY,
    get_business_keys,
    get_instrument_links,
    owners,
)
from tallyroll.operators.quantiles import exact_quantile
from tallyroll.operators.records import (
    INSTRUMENT_ID_COLUMNS,
    RECORD_ORDER,
    feed_name,
    instrument,
    get_instrument_logs,
    is_create,
    is_update,
    union_all,
)
from tallyroll.operators.segments import SegmentPlan
from tallyroll.operators.series import Series
from tallyroll.operators.steps import max_before
from tallyroll.operators.transactions import changed_value, get_changes
from tallyroll.sources.feeds import ACCOUNTS, INSTRUMENT_FEEDS, Feed
from tallyroll.sources.logs import read_logs
from tallyroll.sources.workspace import materialize

# Tracking this many ids bounds the sketch's error at 0.035% of the row count.
TRACKED_IDS = 10_000
HEAVY_HITTER_SHARE = 0.0015


def record_rule_violations(spark: SparkSession, source: str) -> DataFrame:
    """Validate every record against the rules of a create-and-update feed and list the violations.

    Returns one row per record and violated rule. The other jobs tolerate all of these violations,
    so this report is what surfaces them to the owners of the source system.
    """
    join_keys = ["id", "feed"]
    records = union_all(
        log.select(
            feed_name(feed), "id", "op", *RECORD_ORDER, *_content_check_columns(feed)
        )
        for feed, log in read_logs(spark, source).items()
    )
    position = F.struct(*RECORD_ORDER)
    create_position = F.col("created")
    first_creates = materialize(
        records.where(is_create())
        .groupBy(*join_keys)
        .agg(F.min(position).alias("created"))
    )
    rules = {
        "unknown_op": ~is_create() & ~is_update(),
        "create_without_key": is_create() & ~F.col("has_key"),
        "empty_update": is_update() & ~F.col("has_set"),
        "misplaced_payload": is_create() & F.col("has_set")
        | is_update() & F.col("has_data"),
        "repeated_create": is_create() & (position > create_position),
        "update_before_create": is_update()
        & (create_position.isNull() | (position < create_position)),
        "future_time": F.col("is_early"),
    }
    violations = F.array(
        *(F.when(condition, rule) for rule, condition in rules.items())
    )
    return (
        salted_join(records, first_creates, join_keys, "left")
        .select("feed", "seq", F.explode(violations).alias("rule"), "id")
        .where(F.col("rule").isNotNull())
        .distinct()
    )


def link_integrity(spark: SparkSession, source: str) -> DataFrame:
    """Find referential integrity issues that drop or duplicate ledger transactions.

    ``n`` counts the accounts that reference a dangling key, the instruments that share a reused
    key, the changes to an unowned instrument, or the owners of a shared instrument.
    """
    logs = read_logs(spark, source)
    n = F.col("n")

    def count_distinct_per_key(df: DataFrame, column: str) -> DataFrame:
        return df.groupBy(*BUSINESS_KEY).agg(F.count_distinct(column).alias("n"))

    account_counts = count_distinct_per_key(
        get_instrument_links(logs[ACCOUNTS]), "accountId"
    )
    instrument_counts = count_distinct_per_key(get_business_keys(logs), "bank_acc_id")
    owner_counts = materialize(
        owners(logs).groupBy(*INSTRUMENT_ID_COLUMNS).agg(F.count("*").alias("n"))
    )
    records = union_all(
        log.select(*instrument(feed), "seq", changed_value(feed).alias("value"))
        for feed, log in get_instrument_logs(logs)
    )
    n_changes = F.count_distinct(
        F.when(F.col("value").isNotNull(), F.col("seq"))
    ).alias("n")
    unowned_records = salted_join(records, owner_counts, INSTRUMENT_ID_COLUMNS, "anti")
    findings = {
        "dangling_key": account_counts.join(
            instrument_counts, list(BUSINESS_KEY), "anti"
        ),
        "reused_key": instrument_counts.where(n > 1),
        "unowned": unowned_records.groupBy(*INSTRUMENT_ID_COLUMNS).agg(n_changes),
        "shared": owner_counts.where(n > 1),
    }
    return union_all(
        df.toDF("subject", "account_type", "n").withColumn("finding", F.lit(finding))
        for finding, df in findings.items()
    ).select("account_type", "finding", "subject", "n")


def same_time_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find timestamps at which an instrument has conflicting values that need a tie-break.

    At these timestamps, individual ledger amounts depend solely on arrival order. Each row has the
    range of the values and ``final_value``, the value that the ledger carries forward.
    """
    conflict_keys = ["account_type", "bank_acc_id", "ts"]
    changes = get_changes(read_logs(spark, source, *INSTRUMENT_FEEDS))
    # Conflicts are rare, so find them in one cheap pass and run distinct counts only on those.
    has_conflict = (F.min("value") < F.max("value")).alias("differing")
    conflicts = materialize(
        changes.groupBy(*conflict_keys).agg(has_conflict).where("differing")
    )
    return (
        salted_join(changes, conflicts, conflict_keys, "semi")
        .distinct()
        .groupBy(*conflict_keys)
        .agg(
            F.count("*").alias("n_changes"),
            F.count_distinct("value").alias("n_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.max_by("value", "seq").alias("final_value"),
        )
    )


def late_record_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile late, duplicate and out-of-order records per feed and landing day.

    A record is late if it lands more than an hour after its event time, and out of order if a
    record with the same id and a lower ``seq`` has a later event time.
    """
    records = union_all(
        log.select(feed_name(feed), "id", "seq", "ts", "landed_ts")
        for feed, log in read_logs(spark, source).items()
    )
    group_keys = ["feed", "day"]
    day = utc_day("landed_ts").alias("day")
    delay = F.col("delay")
    delay_counts = materialize(
        Series.over(
            records, SegmentPlan.measure(records, ["id", "feed"], ["seq"]), copies="seq"
        )
        .scan(newest_ts=max_before("ts"))
        .frame()
        .groupBy("feed", day, (F.col("landed_ts") - F.col("ts")).alias("delay"))
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("newest_ts") > F.col("ts")).alias("n_out_of_order"),
        )
    )
    totals = delay_counts.groupBy(*group_keys).agg(
        F.sum("n").alias("n_records"),
        F.sum(F.when(delay > HOUR_MS, F.col("n")).otherwise(0)).alias("n_late"),
        F.max(delay).alias("max_delay_ms"),
        F.sum("n_out_of_order").alias("n_out_of_order"),
    )
    return (
        records.groupBy("feed", day)
        .agg(F.count("*").alias("n_rows"))
        .join(totals, group_keys)
        .join(
            exact_quantile(delay_counts, group_keys, "delay", "n", percent=95),
            group_keys,
        )
        .select(
            *group_keys,
            "n_rows",
            "n_records",
            "n_late",
            delay.alias("p95_delay_ms"),
            "max_delay_ms",
            "n_out_of_order",
        )
    )


def approx_busiest_ids(spark: SparkSession, source: str) -> DataFrame:
    """Find each feed's heavy-hitter ids in one pass that shuffles only small sketches.

    The sketch's error has a hard bound, so every id with over 0.2% of a feed's rows is reported
    and none with under 0.1%.
    """
    top_ids = F.expr(f"approx_top_k(id, {int(2 / HEAVY_HITTER_SHARE)}, {TRACKED_IDS})")
    records = union_all(
        log.select(feed_name(feed), "id")
        for feed, log in read_logs(spark, source).items()
    )
    return (
        records.groupBy("feed")
        .agg(top_ids.alias("heaviest"), F.count("*").alias("feed_rows"))
        .select("feed", F.inline("heaviest").alias("id", "estimated_rows"), "feed_rows")
        .where(F.col("estimated_rows") > F.col("feed_rows") * HEAVY_HITTER_SHARE)
    )


def _content_check_columns(feed: Feed) -> list[Column]:
    """Build the boolean flags used by the validation rules, to avoid shuffling full payloads."""
    payload_flags = [
        F.greatest(
            *(F.col(f"{payload}.{field}").isNotNull() for field in fields)
        ).alias(f"has_{payload}")
        for payload, fields in feed.payloads.items()
    ]
    has_key = F.coalesce(f"data.{feed.key_field}", F.lit("")) != ""
    has_future_ts = F.col("ts") > F.col("landed_ts")
    return [*payload_flags, has_key.alias("has_key"), has_future_ts.alias("is_early")]
