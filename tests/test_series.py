"""Test that window operations on segmented keys match plain Python and avoid partition skew."""

from random import Random

import pytest
from pyspark.sql import functions as F

from tallyroll.operators import steps
from tallyroll.operators.periods import join_periods
from tallyroll.operators.segments import SEGMENT_ROWS_SETTING, SegmentPlan
from tallyroll.operators.series import Series
from tallyroll.operators.trailing import with_trailing_sums
from tallyroll.sources.workspace import materialize
from tests.support.compare import rows

KEY, ORDER = ["key"], ["ts", "seq"]


@pytest.fixture(scope="module")
def records() -> list[tuple]:
    """Return sorted (key, ts, seq, value) tuples with tied timestamps and long runs of nulls."""
    rng = Random(3)
    keys = rng.choices(
        ["busy", "second", "", *"abcdefgh"], [30, 10, 3, *[1] * 8], k=260
    )
    values = rng.choices([None, -7, 0, 2, 40], [8, 1, 1, 1, 1], k=len(keys))
    return sorted(
        (key, rng.randrange(-20, 60), seq, values[seq]) for seq, key in enumerate(keys)
    )


@pytest.fixture(scope="module", params=["spark", "as_if_large"])
def table(request, records):
    with_duplicates = records + records[::9]
    Random(4).shuffle(with_duplicates)
    schema = "key string, ts bigint, seq bigint, value bigint"
    return materialize(
        request.getfixturevalue(request.param).createDataFrame(with_duplicates, schema)
    )


@pytest.fixture(scope="module")
def series(table) -> Series:
    return Series.over(table, SegmentPlan.measure(table, KEY, ORDER), copies="seq")


def test_scan_steps_match_python_reference(series, records):
    scanned = series.scan(
        previous=steps.last_non_null_before("value"),
        latest=steps.forward_fill("value"),
        following=steps.first_non_null_after("value"),
        max_before=steps.max_before("value"),
        running_sum=steps.running_sum("value"),
        running_count=steps.running_count(),
        total=steps.total("seq"),
        recent=steps.recent("seq", 11),
    )
    expected = []
    for record in records:
        partition = [row for row in records if row[0] == record[0]]
        index = partition.index(record)
        preceding, cumulative, following = (
            [row[3] for row in frame if row[3] is not None]
            for frame in (
                partition[:index],
                partition[: index + 1],
                partition[index + 1 :],
            )
        )
        seqs = [row[2] for row in partition]
        nearest_values = (
            [None, *preceding][-1],
            [None, *cumulative][-1],
            [*following, None][0],
        )
        aggregates = (
            max(preceding, default=None),
            sum(cumulative),
            index + 1,
            sum(seqs),
        )
        expected.append((*record, *nearest_values, *aggregates, seqs[:index][-11:]))
    assert rows(scanned.frame()) == expected


def test_chained_scans_evaluate_each_window_once(series, records):
    call_count = series.rows.sparkSession.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda value: call_count.add(1) or value, "bigint")
    chained = (
        series.scan(number=steps.running_count())
        .with_columns(number=counting_udf("number"))
        .scan(triangle=steps.running_sum("number"))
        .scan(before=steps.last_non_null_before("triangle"))
    )
    expected = []
    for index, (key, _, seq, _) in enumerate(records):
        n_preceding = sum(row[0] == key for row in records[:index])
        expected.append((seq, n_preceding * (n_preceding + 1) // 2 or None))
    assert rows(chained.frame(), "seq", "before") == sorted(expected)
    assert call_count.value == len(records)


def test_lag_crosses_segment_boundaries(table, records):
    expected = [
        (*record, previous[2] if previous[0] == record[0] else None)
        for previous, record in zip([(None,), *records], records)
    ]
    assert (
        rows(Series.lagged(table, KEY, ORDER, ["seq"], copies="seq").frame())
        == expected
    )


def test_trailing_sums_include_ties_and_exclude_lower_bound(series, records):
    result_df = with_trailing_sums(
        series, count=(F.lit(1), 1), total=(F.col("value"), 25)
    )
    expected = []
    for key, ts, seq, _ in records:
        age_value_pairs = [
            (ts - row_ts, value or 0)
            for row_key, row_ts, _, value in records
            if row_key == key
        ]
        count = sum(age == 0 for age, _ in age_value_pairs)
        expected.append(
            (seq, count, sum(value for age, value in age_value_pairs if 0 <= age < 25))
        )
    assert rows(result_df, "seq", "count", "total") == sorted(expected)


def test_join_periods_matches_rows_to_all_containing_periods(series, records):
    rng = Random(5)
    starts = [
        (key, rng.randrange(-30, 70)) for key in ["busy"] * 40 + ["second", "a", "none"]
    ]
    periods = [
        (key, period_id, start, rng.choice([start + 1, start + 3, start + 50, None]))
        for period_id, (key, start) in enumerate(starts)
    ]
    schema = "key string, number int, valid_from bigint, valid_to bigint"
    periods_df = materialize(series.rows.sparkSession.createDataFrame(periods, schema))
    expected = [
        (seq, period_id)
        for key, ts, seq, _ in records
        for period_key, period_id, start, end in periods
        if period_key == key and start <= ts and (end is None or ts < end)
    ]
    assert rows(join_periods(series, periods_df), "seq", "number") == sorted(expected)


@pytest.mark.parametrize("pile", ["key", "instant", "record"])
def test_skewed_input_is_balanced_across_partitions(spark, pile):
    session, n_rows = spark.newSession(), 90_000
    session.conf.set(SEGMENT_ROWS_SETTING, "1000")
    id_col = F.col("id")
    skewed_id = F.when(id_col % 3 == 0, 0).otherwise(id_col)
    skewed_df = session.range(n_rows).select(
        (skewed_id % 997).alias("key"),
        (id_col if pile == "key" else skewed_id).alias("ts"),
        (skewed_id if pile == "record" else id_col).alias("seq"),
    )
    series = Series.lagged(skewed_df, KEY, ORDER, ["ts"], copies="seq")
    partition_sizes = [
        count
        for _, count in rows(series.frame().groupBy(F.spark_partition_id()).count())
    ]
    assert series.segments.piled_up == (pile == "record")
    assert sum(partition_sizes) == skewed_df.distinct().count()
    assert max(partition_sizes) < n_rows / 8


def test_segment_boundary_count_is_capped_for_large_input(as_if_large, monkeypatch):
    monkeypatch.setattr("tallyroll.operators.segments.MAX_CUTS", 32)
    assert (
        0 < SegmentPlan.measure(as_if_large.range(200_000), [], ["id"]).most_cuts <= 32
    )
