"""Account linkage on shared attributes. High-frequency values are not excluded.

Intermediate tables contain PII, so only the results are retained after each job.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.functions.text import normalize_ascii, extract_digits, normalize_unicode
from tallyroll.operators.graph import connected_components
from tallyroll.operators.joins import skew_join
from tallyroll.operators.ownership import (
    BUSINESS_KEY,
    get_business_keys,
    get_instrument_links,
)
from tallyroll.operators.records import last_non_null, union_all
from tallyroll.operators.similarity import find_similar_pairs
from tallyroll.operators.state import get_account_writes
from tallyroll.sources.feeds import ACCOUNTS
from tallyroll.sources.logs import Logs, read_log, read_logs
from tallyroll.sources.workspace import materialize, passing_steps

# Join key for linking accounts: the attribute type and its normalized value.
LINK_KEY = ("kind", "detail")


def account_households(spark: SparkSession, source: str) -> DataFrame:
    """Group accounts ever linked by an instrument, email or phone number into households.

    Links are transitive. Accounts that share a value are connected to the smallest account ID among
    them rather than pairwise, so there is at most one edge per (account, value) pair.
    """
    with passing_steps(spark) as persist_result:
        return persist_result(_build_households(read_logs(spark, source)))


def _build_households(logs: Logs) -> DataFrame:
    contacts = get_account_writes(logs[ACCOUNTS]).select(
        "accountId",
        _explode_link_keys(
            email=normalize_ascii("email"), phone_number=extract_digits("phone_number")
        ),
    )
    links = materialize(
        union_all([contacts.dropna(), _get_instrument_links(logs)]).distinct()
    )
    min_account_ids = links.groupBy(*LINK_KEY).agg(
        F.min("accountId").alias("b"), F.count("*").alias("n")
    )
    edges = skew_join(
        links.withColumnRenamed("accountId", "a"),
        min_account_ids.where("n > 1"),
        LINK_KEY,
    )
    components = connected_components(edges).toDF("accountId", "household_id")

    household_sizes = components.groupBy("household_id").agg(
        (F.count("*") + 1).alias("household_size")
    )
    members = (
        logs[ACCOUNTS]
        .select(F.col("id").alias("accountId"))
        .distinct()
        .join(components, "accountId", "left")
        .withColumn("household_id", F.coalesce("household_id", "accountId"))
    )
    return (
        skew_join(members, household_sizes, ["household_id"], "left")
        .fillna({"household_size": 1})
        .select("accountId", "household_id", "household_size")
    )


def duplicate_customers(
    spark: SparkSession, source: str, max_edits: int = 2
) -> DataFrame:
    """Find likely duplicate customers: accounts with a shared contact and a fuzzy name match.

    Address, email and phone number act as blocking keys. Names are matched by signature within each
    block, which avoids an all-pairs comparison even when, for example, a branch's phone number
    appears on a third of all accounts.
    """
    with passing_steps(spark) as persist_result:
        return persist_result(
            _find_duplicate_accounts(read_log(spark, source, ACCOUNTS), max_edits)
        )


def _find_duplicate_accounts(account_log: DataFrame, max_edits: int) -> DataFrame:
    fields = ("name", "address", "email", "phone_number")
    link_keys = _explode_link_keys(
        address=normalize_unicode("address"),
        email=normalize_unicode("email"),
        phone_number=extract_digits("phone_number"),
    )
    contacts = materialize(
        get_account_writes(account_log)
        .groupBy("accountId")
        .agg(*(last_non_null(field).alias(field) for field in fields))
        .withColumn("name", normalize_unicode("name"))
        .select("accountId", "name", link_keys)
    ).dropna()
    shared_keys = contacts.groupBy(*LINK_KEY).count().where(F.col("count") > 1)
    contacts = materialize(skew_join(contacts, shared_keys, LINK_KEY, "semi"))

    name = F.col("name")
    matches = find_similar_pairs(contacts, LINK_KEY, "name", max_edits).unionByName(
        contacts.select(
            *LINK_KEY,
            name.alias("left_text"),
            name.alias("right_text"),
            F.lit(0).alias("distance"),
        ).distinct()
    )
    for side in ("left", "right"):
        side_contacts = contacts.withColumnsRenamed(
            {"name": f"{side}_text", "accountId": side}
        )
        matches = skew_join(matches, side_contacts, [*LINK_KEY, f"{side}_text"])
    return (
        matches.where((F.col("distance") > 0) | (F.col("left") < F.col("right")))
        .groupBy(
            F.least("left", "right").alias("left_id"),
            F.greatest("left", "right").alias("right_id"),
            F.col("distance").alias("name_distance"),
        )
        .agg(F.count("*").cast("int").alias("n_shared"))
    )


def _explode_link_keys(**attributes: Column) -> Column:
    attribute_map = F.map_from_arrays(
        F.lit(list(attributes)), F.array(*attributes.values())
    )
    return F.explode(attribute_map).alias(*LINK_KEY)


def _get_instrument_links(logs: Logs) -> DataFrame:
    """Return links that connect an instrument's owners without enumerating owner-instrument pairs.

    Accounts are linked by each business key they reference that exists on an instrument. One
    representative account per key is also linked to the instruments with that key, which connects
    the different keys of the same instrument.
    """
    account_keys = (
        get_instrument_links(logs[ACCOUNTS])
        .select(*BUSINESS_KEY, "accountId")
        .distinct()
    )
    instrument_keys = (
        get_business_keys(logs).select(*BUSINESS_KEY, "bank_acc_id").distinct()
    )
    matched_keys = skew_join(
        account_keys,
        instrument_keys.select(*BUSINESS_KEY).distinct(),
        BUSINESS_KEY,
        "semi",
    )
    representatives = account_keys.groupBy(*BUSINESS_KEY).agg(
        F.min("accountId").alias("accountId")
    )
    sources = {
        "instrument_key": matched_keys,
        "bank_acc_id": skew_join(instrument_keys, representatives, BUSINESS_KEY),
    }
    return union_all(
        df.select(
            "accountId",
            F.concat_ws(".", "account_type", F.lit(column)).alias("kind"),
            F.col(column).alias("detail"),
        )
        for column, df in sources.items()
    )
