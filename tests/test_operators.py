"""Test the generic operators against brute-force references on random data with hot keys and ties."""

import math
import random
from datetime import UTC, date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tellerflow.functions import times
from tellerflow.functions.times import TimeWindow
from tellerflow.operators import history, keyed
from tellerflow.operators.bloom import BloomTable
from tellerflow.operators.history import (
    asof_join,
    greatest,
    split_hot_keys,
    total,
    with_history_aggregates,
)
from tellerflow.operators.intervals import (
    windows_to_segments,
    join_to_segments,
    find_window_gaps,
    with_covering_aggregates,
)
from tellerflow.operators.keyed import (
    exclude_existing_keys,
    first_per_key,
    last_per_key,
    top_n_per_key,
)
from tellerflow.operators.percentiles import exact_percentiles
from tellerflow.schemas import RUN_LOG_SCHEMA
from tests.rows import (
    timestamp_at,
    collect_dicts,
    make_df,
    run,
    transaction,
    make_transaction_df,
    values,
)


def skewed_rows(count: int, seed: int) -> list[tuple]:
    """Generate (id, key, kind, time, value) rows. About half share one key and about a third share one time."""
    rng = random.Random(seed)
    return [
        (
            row_id,
            rng.choice(["hot", "hot", None, f"k{rng.randrange(30)}"]),
            rng.choice(["a", "b", None]),
            rng.choice([50, rng.randrange(100), rng.randrange(-100, 100)]),
            rng.choice([None, rng.randrange(-9, 99)]),
        )
        for row_id in range(count)
    ]


SKEWED_SCHEMA = "id long, key string, kind string, time long, value long"


@pytest.mark.parametrize("count", [0, 20, 1500])
def test_history_aggregates_cover_strictly_earlier_rows_per_key(spark, count):
    rows = skewed_rows(count, seed=count)
    value_col = F.col("value")
    aggregates = {
        "a": total(value_col),
        "b": total(value_col, per=["kind"]),
        "c": greatest(value_col),
    }
    result_df = with_history_aggregates(
        make_df(spark, SKEWED_SCHEMA, rows), ["key"], [F.col("time")], **aggregates
    )
    expected = []
    for row_id, key, kind, time, _ in rows:
        preceding = [
            (k, v)
            for _, other_key, k, t, v in rows
            if other_key == key and t < time and v is not None
        ]
        amounts = [v for _, v in preceding]
        expected.append(
            (
                row_id,
                sum(amounts),
                sum(v for k, v in preceding if k == kind),
                max(amounts, default=None),
            )
        )
    assert values(result_df, "id", "a", "b", "c") == expected


def test_history_count_without_keys_gives_global_row_numbers(spark):
    rows = skewed_rows(1500, seed=1)
    result_df = with_history_aggregates(
        make_df(spark, SKEWED_SCHEMA, rows),
        [],
        [F.col("time"), F.col("id")],
        place=total(F.lit(1)),
    )
    sorted_rows = sorted(rows, key=lambda row: (row[3], row[0]))
    assert values(result_df, "place", "id") == [
        (i, row[0]) for i, row in enumerate(sorted_rows)
    ]


def test_history_aggregates_with_max_slices(spark, monkeypatch):
    monkeypatch.setattr(history, "SLICES_PER_TASK", history.MAX_SLICES)
    numbered_df = with_history_aggregates(
        spark.range(600_000), [], [F.col("id")], place=total(F.lit(1))
    )
    assert numbered_df.filter("place = id").count() == 600_000


@pytest.mark.parametrize("time", ["id", "0", "pow(id, 0.1)"])
def test_split_hot_keys_bounds_slice_size(spark, time):
    df = spark.range(60_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id) AS key", f"CAST({time} AS LONG) AS time"
    )
    sizes_df = (
        split_hot_keys(df, ["key"], ["time"]).groupBy("key", "_slice", "_salt").count()
    )
    assert sizes_df.agg(F.max("count")).first()[0] < 7_500


@pytest.mark.parametrize("inclusive", [True, False])
def test_asof_join_matches_latest_candidate(spark, inclusive):
    left = skewed_rows(600, seed=2)
    right = skewed_rows(600, seed=3)
    joined_df = asof_join(
        make_df(spark, SKEWED_SCHEMA, left),
        make_df(spark, SKEWED_SCHEMA, right),
        ["key"],
        F.col("time"),
        inclusive,
    )
    expected = [
        (
            row_id,
            max(
                (
                    (r[3], r[0])
                    for r in right
                    if r[1] == key and r[3] < time + inclusive
                ),
                default=(0, None),
            )[1],
        )
        for row_id, key, _, time, _ in left
    ]
    assert (
        values(joined_df.withColumn("matched", F.col("match.id")), "id", "matched")
        == expected
    )


def test_percentiles_are_exact_even_for_tightly_clustered_large_values(spark):
    rng = random.Random(4)
    groups = {
        "wide": [rng.randrange(-(10**12), 10**12) for _ in range(999)],
        "crowded": [
            2**62 + rng.randrange(10 ** rng.randrange(1, 15)) for _ in range(500)
        ],
        "tied": [rng.choice([-1, 0, 0, 1]) for _ in range(100)],
        None: [7],
    }
    df = make_df(
        spark,
        "key string, value long",
        [(key, value) for key, group in groups.items() for value in group],
    )
    percentiles = [1, 50, 99, 100]
    assert set(
        values(
            exact_percentiles(df, ["key"], "value", percentiles),
            "key",
            "percent",
            "value",
        )
    ) == {
        (key, p, sorted(group)[math.ceil(len(group) * p / 100) - 1])
        for key, group in groups.items()
        for p in percentiles
    }


def test_first_and_last_per_key_preserve_nulls(spark):
    df = make_df(
        spark,
        "key string, seq long, value string",
        [("a", 2, "late"), ("a", 1, None), (None, 3, "x")],
    )
    assert values(first_per_key(df, ["key"], ["seq"]), "key", "value") == [
        (None, "x"),
        ("a", None),
    ]
    assert values(last_per_key(df, ["key"], ["seq"]), "key", "value") == [
        (None, "x"),
        ("a", "late"),
    ]


@pytest.mark.parametrize("size", [3, 1200])
def test_top_n_per_key(spark, size):
    top_df = top_n_per_key(
        spark.range(9000).withColumn("key", F.col("id") % 2), ["key"], ["id"], size
    )
    assert values(top_df, "id", "place") == [(i, i // 2 + 1) for i in range(2 * size)]


@pytest.mark.parametrize(
    "hashed, filtered, most_left", [(9, 9, 3), (0, 9, 5), (0, 0, 1003)]
)
def test_exclude_existing_keys_is_consistent_across_prefilter_strategies(
    spark, monkeypatch, hashed, filtered, most_left
):
    monkeypatch.setattr(keyed, "MAX_HASHED_KEYS", hashed)
    monkeypatch.setattr(keyed, "MAX_FILTERED_KEYS", filtered)
    batch_df = make_df(spark, "key string", [("a",), ("a ",), ("A",), ("",)])
    stored_df = make_df(
        spark, "key string", [("a",), ("a",), ("",), *((str(i),) for i in range(1000))]
    )
    assert values(exclude_existing_keys(batch_df, stored_df, ["key"]), "key") == [
        "A",
        "a ",
    ]
    assert keyed.prefilter_by_keys(stored_df, batch_df, ["key"]).count() <= most_left


def test_interval_join_matches_events_to_containing_windows(spark):
    rng = random.Random(5)
    starts = [rng.randrange(-90_000, 90_000, 150) for _ in range(150)]
    intervals = [
        (start, start + rng.choice([-300, 0, 1, 300, 450, 7200])) for start in starts
    ] + [(-(10**10), 10**10)]
    event_times = [rng.randrange(-90_000, 90_000, 150) for _ in range(400)]
    windows_df = make_df(
        spark,
        RUN_LOG_SCHEMA,
        [run(i, start, end, 0) for i, (start, end) in enumerate(intervals)],
    )
    events_df = make_transaction_df(
        spark,
        [
            transaction(f"{i:03}", event_time)
            for i, event_time in enumerate(event_times)
        ],
    )
    assert values(
        join_to_segments(events_df, windows_to_segments(windows_df, events_df)),
        "event_id",
        "run_id",
    ) == [
        (f"{i:03}", run_id)
        for i, event_time in enumerate(event_times)
        for run_id, (start, end) in enumerate(intervals)
        if start <= event_time < end
    ]
    coverage_df = with_covering_aggregates(
        events_df, windows_df.filter("run_id < 150"), F.count("*").alias("holders")
    )
    assert values(coverage_df, "event_id", "holders") == [
        (
            f"{i:03}",
            sum(start <= event_time < end for start, end in intervals[:150]) or None,
        )
        for i, event_time in enumerate(event_times)
    ]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(0, 300), st.integers(-1, 6)), min_size=35, max_size=120
    )
)
def test_find_window_gaps_returns_uncovered_intervals(spark, spans):
    windows_df = make_df(
        spark,
        RUN_LOG_SCHEMA,
        [run(0, start, start + duration, 0) for start, duration in spans],
    )
    covered = sorted(
        {
            second
            for start, duration in spans
            for second in range(start, start + duration)
        }
    )
    expected = [
        (timestamp_at(prev + 1), timestamp_at(curr))
        for prev, curr in zip(covered, covered[1:])
        if curr > prev + 1
    ]
    assert (
        values(find_window_gaps(windows_df), "window_start", "window_end") == expected
    )


def test_reloaded_bloom_filter_accepts_new_keys_without_false_negatives(spark, folder):
    keys_df = spark.range(30_000).selectExpr("id", "CAST(id AS STRING) AS key")
    BloomTable.build(keys_df.filter("id < 5000"), "key", capacity=10_000).save(
        folder / "filter"
    )
    updated_filter = BloomTable.load(folder / "filter").including(
        keys_df.filter("id BETWEEN 5000 AND 9999"), "key"
    )
    positives = values(
        updated_filter.probe(keys_df, "key", "maybe").filter("maybe"), "id"
    )
    assert positives[:10_000] == list(range(10_000)) and len(positives) < 10_020


def test_time_expressions_floor_pre_epoch_timestamps(spark):
    timestamp = times.timestamp_literal("1969-12-31T23:59:59.9995Z")
    columns = {
        "day": times.utc_date(timestamp),
        "hour": times.utc_hour(timestamp),
        "text": times.format_iso_timestamp(timestamp),
        "start": times.window_start(timestamp),
        "month": times.year_month(timestamp, "Asia/Bangkok"),
    }
    (row,) = collect_dicts(spark.range(1).withColumns(columns).drop("id"))
    start = datetime(1969, 12, 31, 23, 55, tzinfo=UTC)
    assert list(row.values()) == [
        date(1969, 12, 31),
        23,
        "1969-12-31T23:59:59Z",
        start,
        197001,
    ]


def test_time_windows():
    assert TimeWindow.last_closed("2025-11-20T17:09:59+07:00") == TimeWindow(
        timestamp_at(), timestamp_at(300)
    )
    assert TimeWindow.last_closed(
        timestamp_at(600), timedelta(minutes=10)
    ) == TimeWindow.between("2025-11-20T10:00:00", timestamp_at(600))
    with pytest.raises(ValueError):
        TimeWindow.between(timestamp_at(1), timestamp_at(0))
