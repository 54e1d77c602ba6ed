"""Detection of rings: short cycles of transfers that return funds to the originating account.

Extending paths from their first transfer would cross join a hub's incoming and outgoing
transfers. Instead, accounts are ranked by degree (transfer count), and each ring is built once,
at its highest-ranked account, by joining an outbound path with an inbound path. A path is never
extended through an account that outranks both of its endpoints.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.functions.numbers import floor_div
from tallyroll.functions.time import HOUR_MS
from tallyroll.operators.joins import skew_join
from tallyroll.operators.transfers import match_transfers
from tallyroll.sources.feeds import SAVINGS
from tallyroll.sources.logs import read_log
from tallyroll.sources.workspace import materialize

RING_SPAN_MS = 72 * HOUR_MS
MIN_PERCENT_FORWARDED = 90

# Above this degree, legs are bucketed by time and amount, and only nearby grid cells are compared.
HUB_THRESHOLD = 32
# Slightly more than the maximum decrease in log amount across a four-transfer ring.
LOG_AMOUNT_CELL_WIDTH = 3.1 * math.log(100 / MIN_PERCENT_FORWARDED)
# (time, amount) offsets to the next leg's cell: it is later and smaller, or earlier and larger.
NEIGHBOUR_CELL_OFFSETS = ((0, 0), (1, 0), (0, -1), (1, -1), (-1, 0), (0, 1), (-1, 1))


def transfer_rings(spark: SparkSession, source: str) -> DataFrame:
    """Find cycles of two to four transfers within three days that forward 90% to 100% per hop.

    Such round-tripping inflates turnover or hides the origin of funds. Returns one row per ring,
    with ``payer_seqs`` listing the sequence numbers of its payments in time order.
    """
    return find_rings(match_transfers(read_log(spark, source, SAVINGS)))


def find_rings(transfers_df: DataFrame) -> DataFrame:
    """Find rings in a DataFrame of transfers (payer_seq, payer_id, payee_id, ts, amount)."""
    start, end = F.col("start"), F.col("end")
    edges_df = _build_ranked_edges(materialize(transfers_df))
    descending_df = edges_df.where(start > end)
    ascending_df = edges_df.where(start < end)
    outbound_df = descending_df.union(
        _extend_paths(descending_df, edges_df)
        .where(start > end)
        .select(edges_df.columns)
    )
    inbound_df = ascending_df.union(
        _extend_paths(edges_df, ascending_df)
        .where(start < end)
        .select(edges_df.columns)
    )

    # Legs are in cycle order from an arbitrary start, so time wraps around at exactly one account.
    first_leg = _leg_at("legs", 1)
    last_leg = _leg_at("legs", -1)
    payers = F.col("legs.payer_id")
    rings_df = (
        _extend_paths(inbound_df, outbound_df, closing=True)
        .where(F.size("head.legs") <= F.size("tail.legs"))
        .where(
            F.when(F.col("wraps") == 1, _forwards_funds(last_leg, first_leg)).otherwise(
                _closes_ring(last_leg, first_leg)
            )
        )
        .where(F.size(F.array_distinct(payers)) == F.size(payers))
        .select(F.sort_array("legs").alias("legs"))
    )
    return rings_df.select(
        F.array_join(F.col("legs.payer_seq").cast("array<string>"), ",").alias(
            "payer_seqs"
        ),
        first_leg["payer_id"].alias("origin_id"),
        F.size("legs").alias("n_transfers"),
        first_leg["ts"].alias("start_ts"),
        last_leg["ts"].alias("end_ts"),
        first_leg["amount"].alias("sent"),
        last_leg["amount"].alias("returned"),
    )


def _build_ranked_edges(transfers_df: DataFrame) -> DataFrame:
    """Build one-leg paths, with ranked endpoints, between accounts that both pay and receive."""
    ranks_df = materialize(
        transfers_df.select(
            F.posexplode(F.array("payer_id", "payee_id")).alias("side", "id")
        )
        .groupBy("id")
        .agg(
            F.count("*").alias("degree"),
            (F.min("side") < F.max("side")).alias("two_way"),
        )
        .where("two_way")
        .select("id", F.struct("degree", "id").alias("rank"))
    )
    payer_ranked_df = skew_join(
        transfers_df, ranks_df.toDF("payer_id", "start"), ["payer_id"]
    )
    leg = F.struct("ts", "payer_seq", "payer_id", "amount")
    return materialize(
        skew_join(
            payer_ranked_df, ranks_df.toDF("payee_id", "end"), ["payee_id"]
        ).select("start", "end", F.array(leg).alias("legs"), F.lit(0).alias("wraps"))
    )


def _extend_paths(
    heads_df: DataFrame, tails_df: DataFrame, closing: bool = False
) -> DataFrame:
    """Append each tail path to the heads it can follow. If ``closing``, they must form a cycle."""

    def with_join_keys(
        paths_df: DataFrame, alias: str, join_end: str, far_end: str, cells: Column
    ) -> DataFrame:
        return paths_df.select(
            F.struct("*").alias(alias),
            F.struct(
                F.col(f"{join_end}.id").alias("at"),
                (F.col(f"{far_end}.id") if closing else F.lit("")).alias("far"),
            ).alias("joint"),
            F.explode(
                F.when(F.col(f"{join_end}.degree") > HUB_THRESHOLD, cells).otherwise(
                    F.lit([[0, 0]])
                )
            ).alias("cell"),
        )

    neighbour_cells = F.array(
        *(_grid_cell(_leg_at("legs", -1), *offset) for offset in NEIGHBOUR_CELL_OFFSETS)
    )
    candidates_df = skew_join(
        with_join_keys(heads_df, "head", "end", "start", neighbour_cells),
        with_join_keys(
            tails_df,
            "tail",
            "start",
            "end",
            F.array(_grid_cell(_leg_at("legs", 1), 0, 0)),
        ),
        ["joint", "cell"],
    )
    in_leg = _leg_at("head.legs", -1)
    out_leg = _leg_at("tail.legs", 1)
    wraps_at_join = F.when(_forwards_funds(in_leg, out_leg), 0).when(
        _closes_ring(in_leg, out_leg), 1
    )
    return candidates_df.select(
        "head",
        "tail",
        "head.start",
        "tail.end",
        F.concat("head.legs", "tail.legs").alias("legs"),
        (F.col("head.wraps") + wraps_at_join + F.col("tail.wraps")).alias("wraps"),
    ).where(F.col("wraps") <= 1)


def _forwards_funds(leg: Column, next_leg: Column) -> Column:
    """Check whether ``next_leg`` forwards the funds received in ``leg``."""
    forwarded = next_leg["amount"]
    received = leg["amount"]
    in_window = (next_leg["ts"] - leg["ts"]).between(1, RING_SPAN_MS)
    return (
        in_window
        & (forwarded <= received)
        & (forwarded * 100 >= received * MIN_PERCENT_FORWARDED)
    )


def _closes_ring(last_leg: Column, first_leg: Column) -> Column:
    """Check whether ``last_leg`` can close a ring that starts with ``first_leg``."""
    in_window = (last_leg["ts"] - first_leg["ts"]).between(1, RING_SPAN_MS)
    return in_window & (last_leg["amount"] <= first_leg["amount"])


def _grid_cell(leg: Column, time_offset: int, amount_offset: int) -> Column:
    return F.array(
        floor_div(leg["ts"], RING_SPAN_MS) + time_offset,
        F.floor(F.log(leg["amount"]) / LOG_AMOUNT_CELL_WIDTH) + amount_offset,
    )


def _leg_at(legs_col: str, index: int) -> Column:
    return F.element_at(legs_col, index)
