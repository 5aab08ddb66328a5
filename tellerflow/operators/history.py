"""Skew-resistant window operations: running totals, previous-row lookups and as-of joins.

A window partitioned by customer would sort a third of the table in one task if one customer held a
third of the rows. Hot keys are therefore range-partitioned into evenly sized *slices*, using sampled
boundaries. Each slice is scanned independently and combined with the aggregate of the preceding
slices. Sampling only affects the boundaries: results are always exact.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerflow.operators.keyed import null_safe_join, union_all
from tellerflow.session import get_parallelism
from tellerflow.sources.scratch import materialize

SLICES_PER_TASK = 4
MAX_SLICES = 32_768
SAMPLES_PER_SLICE = 32


@dataclass(frozen=True)
class HistoryAggregate:
    """An aggregate of ``value`` over preceding rows, additionally partitioned by the ``per`` columns.

    ``aggregate`` must give the same result over partial aggregates as over the original values.
    ``combine`` merges two partial aggregates, either of which may be null.
    """

    value: Column
    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]
    per: tuple[str, ...] = ()


def total(value: Column, per: Sequence[str] = ()) -> HistoryAggregate:
    """Define a running sum of the preceding values, which is zero if there are none."""
    return HistoryAggregate(
        value, F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b), tuple(per)
    )


def greatest(value: Column) -> HistoryAggregate:
    """Define a running maximum of the preceding values, which is null if there are none.

    For a struct whose first field is the time, this gives the latest value.
    """
    return HistoryAggregate(value, F.max, F.greatest)


def with_history_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    like: DataFrame | None = None,
    **measures: HistoryAggregate,
) -> DataFrame:
    """Add each measure, aggregated over the rows with the same key that are strictly earlier by ``order_by``.

    ``order_by`` must be non-null. It is either one integer column, in which case tied rows exclude each
    other, or several columns that together are unique within a key. Null keys form one group, and with
    no ``keys`` all rows do. The input is shuffled once but scanned up to four times, mostly for a few
    columns, so materialize it if it is expensive to compute. Two of the scans only determine the slice
    boundaries, and can instead read ``like``, a cheaper DataFrame with a similar key and order distribution.
    """
    sort_cols = [f"_order_{i}" for i in range(len(order_by))]
    inputs = df.withColumns(
        {
            **dict(zip(sort_cols, order_by)),
            **{name: m.value for name, m in measures.items()},
        }
    )
    sliced = split_hot_keys(
        inputs,
        keys,
        sort_cols,
        like and like.withColumns(dict(zip(sort_cols, order_by))),
    )

    measures_by_group: dict[tuple[str, ...], dict[str, HistoryAggregate]] = {}
    for name, measure in measures.items():
        measures_by_group.setdefault((*keys, *measure.per), {})[name] = measure

    windowed = sliced
    for group_cols in sorted(measures_by_group, key=len):
        window = Window.partitionBy("_salt", "_slice", *group_cols).orderBy(*sort_cols)
        preceding = (
            window.rangeBetween if len(sort_cols) == 1 else window.rowsBetween
        )(Window.unboundedPreceding, -1)
        windowed = windowed.withColumns(
            {
                name: m.aggregate(name).over(preceding)
                for name, m in measures_by_group[group_cols].items()
            }
        )
    all_group_cols = list(
        dict.fromkeys(name for group_cols in measures_by_group for name in group_cols)
    )
    slice_aggs = (
        measure.aggregate(name).alias(name) for name, measure in measures.items()
    )
    slices = (
        sliced.filter("_is_hot").groupBy("_slice", *all_group_cols).agg(*slice_aggs)
    )
    # With one row per slice, the size is bounded by MAX_SLICES. Materialize finer groupings so Spark knows their size.
    slices = (
        slices if len(all_group_cols) == len(keys) else materialize(slices, "slices")
    )
    for group_cols, group_measures in measures_by_group.items():
        prior_totals = _aggregate_prior_slices(slices, group_cols, group_measures)
        prior_totals = (
            F.broadcast(prior_totals) if len(group_cols) == len(keys) else prior_totals
        )
        windowed = null_safe_join(
            windowed, prior_totals, ["_slice", *group_cols], "left"
        )
    return windowed.select(
        *df.columns,
        *(
            m.combine(F.col(name), F.col(f"_carried_{name}")).alias(name)
            for name, m in measures.items()
        ),
    )


def with_previous_event(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str] = ()
) -> DataFrame:
    """Add the previous event with the same key, ordered by ``timestamp`` and then ``event_id``.

    The ``previous`` struct holds those two fields plus ``columns``; ``gap_us`` is the elapsed time in microseconds.
    """
    order_by = [F.unix_micros("timestamp"), F.col("event_id")]
    with_previous = with_history_aggregates(
        df,
        keys,
        order_by,
        previous=greatest(F.struct("timestamp", "event_id", *columns)),
    )
    return with_previous.withColumn(
        "gap_us", F.unix_micros("timestamp") - F.unix_micros("previous.timestamp")
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_expr: Column,
    inclusive: bool,
) -> DataFrame:
    """Add a ``match`` struct to each left row: the latest preceding right row with the same key, or null.

    ``time_expr`` is an integer expression valid on both sides. With ``inclusive``, a right row at the same
    time also matches. Ties go to the greatest row by the right side's remaining columns. The two sides
    are unioned and scanned in order, so no candidate pairs are generated.
    """
    candidate = F.struct(
        time_expr.alias("_time"), *(name for name in right.columns if name not in keys)
    )
    combined = union_all(
        [
            left.withColumn("_time", time_expr),
            right.select(
                *keys,
                (time_expr - int(inclusive)).alias("_time"),
                candidate.alias("_candidate"),
            ),
        ]
    )
    with_matches = with_history_aggregates(
        combined, keys, [F.col("_time")], match=greatest(F.col("_candidate"))
    )
    return with_matches.filter(F.col("_candidate").isNull()).select(
        *left.columns, "match"
    )


def split_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    sort_cols: Sequence[str],
    like: DataFrame | None = None,
) -> DataFrame:
    """Flag hot keys in ``_is_hot``, and add ``_slice`` and ``_salt`` to split them into task-sized groups.

    ``_slice`` is zero for ordinary keys and increases with ``sort_cols`` within a hot key. Rows exactly
    on a boundary get their own slice. They are tied, so none precedes another and they can be salted:
    even a third of all rows at one timestamp are distributed evenly. For all other rows, ``_salt`` is a
    hash of the key and slice, which sorts faster than the key itself.
    """
    spark = df.sparkSession
    # Hash collisions are harmless: colliding keys just share slice boundaries.
    key_hash = F.xxhash64(F.lit(0), *keys)
    position_cols = {"_key_hash": key_hash, "_point": F.struct(*sort_cols)}
    annotated = df.withColumns(position_cols)
    boundaries = _sample_slice_boundaries(
        (like or df).withColumns(position_cols).select(*position_cols)
    )
    arrow_boundaries = boundaries.toArrow()
    if arrow_boundaries.num_rows == 0:
        return df.withColumns(
            {"_is_hot": F.lit(False), "_slice": F.lit(0), "_salt": key_hash}
        )

    annotated = annotated.join(
        F.broadcast(spark.createDataFrame(arrow_boundaries, boundaries.schema)),
        "_key_hash",
        "left",
    )
    sort_key = F.col("_point")
    boundary_index = F.col("_passed")
    annotated = annotated.withColumn("_passed", F.lit(0))
    # Binary search for the number of boundaries before each row, unrolled for codegen. Each step uses a
    # single-row explode because the optimizer would inline plain columns, doubling the plan at every step.
    for bit in reversed(
        range(max(len(points) for points in arrow_boundaries["_cuts"]).bit_length())
    ):
        step = F.when(
            F.get("_cuts", boundary_index + (2**bit - 1)) < sort_key, 2**bit
        ).otherwise(0)
        annotated = annotated.withColumn(
            "_passed", F.explode(F.array(boundary_index + step))
        )
    on_boundary = F.get("_cuts", boundary_index).eqNullSafe(sort_key)
    slice_id = boundary_index * 2 + on_boundary.cast("int")
    boundary_salt = F.when(
        on_boundary, F.pmod(F.hash(*df.columns), F.lit(_slice_count(df)))
    )
    return annotated.select(
        *df.columns,
        F.col("_cuts").isNotNull().alias("_is_hot"),
        slice_id.alias("_slice"),
        F.xxhash64("_key_hash", slice_id, boundary_salt).alias("_salt"),
    )


def _slice_count(df: DataFrame) -> int:
    return min(SLICES_PER_TASK * get_parallelism(df.sparkSession), MAX_SLICES)


def _sample_slice_boundaries(df: DataFrame) -> DataFrame:
    """Sample sorted boundaries for each key larger than one slice, up to about MAX_SLICES across all keys."""
    fraction = min(1.0, _slice_count(df) * SAMPLES_PER_SLICE / max(df.count(), 1))
    rank = F.row_number().over(Window.partitionBy("_key_hash").orderBy("_point"))
    return (
        df.sample(fraction=fraction, seed=0)
        .withColumn("_rank", rank)
        .filter(F.col("_rank") % SAMPLES_PER_SLICE == 0)
        .groupBy("_key_hash")
        .agg(F.sort_array(F.collect_set("_point")).alias("_cuts"))
    )


def _aggregate_prior_slices(
    slices: DataFrame, group_cols: Sequence[str], measures: dict[str, HistoryAggregate]
) -> DataFrame:
    """For each slice of a hot key, aggregate the measures over all preceding slices."""
    preceding = (
        Window.partitionBy(*group_cols)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_aggs = (
        measure.aggregate(name).alias(name) for name, measure in measures.items()
    )
    prior_aggs = (
        measure.aggregate(name).over(preceding).alias(f"_carried_{name}")
        for name, measure in measures.items()
    )
    return (
        slices.groupBy("_slice", *group_cols)
        .agg(*slice_aggs)
        .select("_slice", *group_cols, *prior_aggs)
    )
