"""Range joins on half-open time windows that may have any width, overlap, nest or repeat.

Spark plans a join on ``start <= time < end`` as a nested loop over all pairs. Here the timeline is
split into fixed-width *cells*, and each cell is recursively halved into *segments*, as in a segment tree.
A whole cell is one segment, and any interval within it needs at most two per level. An equi-join matches
each event to its containing segment at each level, so the cost is near-linear regardless of overlap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerflow.functions.times import (
    DAY,
    RUN_WIDTH,
    floor_div,
    to_micros,
    window_index,
)
from tellerflow.operators.history import greatest, with_history_aggregates
from tellerflow.sources.scratch import materialize

CELL_WIDTH = RUN_WIDTH

# A segment spans 2**level microseconds, starting at offset slot * 2**level within its cell.
SEGMENT_KEYS = ("cell", "level", "slot")
_MAX_LEVEL = to_micros(CELL_WIDTH).bit_length()


def _split_by_width(intervals: DataFrame, width_us: int) -> DataFrame:
    """Explode each interval into one row per overlapping ``cell`` of ``width_us``, clipped to that cell."""
    cells = F.sequence(
        floor_div(F.col("from_us"), width_us), floor_div(F.col("to_us") - 1, width_us)
    )
    return intervals.withColumn("cell", F.explode(cells)).withColumns(
        {
            "from_us": F.greatest("from_us", F.col("cell") * width_us),
            "to_us": F.least("to_us", (F.col("cell") + 1) * width_us),
        }
    )


def split_into_cells(windows: DataFrame, events: DataFrame) -> DataFrame:
    """Split each window into one half-open interval [``from_us``, ``to_us``) per ``cell``.

    Days without events are pruned, so a window that spans centuries stays cheap.
    """
    bounds = {
        "from_us": F.unix_micros("window_start"),
        "to_us": F.unix_micros("window_end"),
    }
    daily_intervals = _split_by_width(
        windows.filter(F.col("window_start") < F.col("window_end")).withColumns(bounds),
        to_micros(DAY),
    )
    event_days = events.select(window_index("timestamp", DAY).alias("cell")).distinct()
    return _split_by_width(
        daily_intervals.join(event_days, "cell", "left_semi"), to_micros(CELL_WIDTH)
    )


def split_into_segments(intervals: DataFrame) -> DataFrame:
    """Decompose each interval within a cell into the minimum number of segments."""
    cell_start = F.col("cell") * to_micros(CELL_WIDTH)
    start = F.col("from_us") - cell_start
    end = F.col("to_us") - cell_start
    relative_intervals = intervals.withColumns(
        {
            "from_us": start,
            "to_us": F.when(end < to_micros(CELL_WIDTH), end).otherwise(2**_MAX_LEVEL),
        }
    )

    def get_boundary_segments(level: Column) -> Column:
        """Return the first and last segments at this level inside the interval, unless their siblings are too."""
        first = -_shift_right(-F.col("from_us"), level)
        last = _shift_right(F.col("to_us"), level) - 1
        slots = F.array(F.when(first % 2 == 1, first), F.when(last % 2 == 0, last))
        valid_slots = F.filter(slots, lambda slot: slot.isNotNull() & (first <= last))
        return F.transform(
            valid_slots, lambda slot: F.struct(level.alias("level"), slot.alias("slot"))
        )

    is_full_cell = F.col("to_us") - F.col("from_us") == 2**_MAX_LEVEL
    levels = F.sequence(
        F.when(is_full_cell, _MAX_LEVEL).otherwise(0), F.lit(_MAX_LEVEL)
    )
    return relative_intervals.select(
        "*", F.inline(F.flatten(F.transform(levels, get_boundary_segments)))
    ).drop("from_us", "to_us")


def windows_to_segments(windows: DataFrame, events: DataFrame) -> DataFrame:
    """Decompose each window into segments, keeping only the days that have ``events``."""
    return split_into_segments(split_into_cells(windows, events))


def join_to_segments(events: DataFrame, segments: DataFrame) -> DataFrame:
    """Join each event to the rows of ``segments`` that contain its ``timestamp``.

    An event probes only the levels present in its cell, usually just one. Materialize the segments
    first, so that Spark knows their size and can broadcast them instead of shuffling the events.
    """
    return _with_segment_keys(events, segments, "inner").join(
        segments, list(SEGMENT_KEYS)
    )


def with_covering_aggregates(
    events: DataFrame, windows: DataFrame, *aggregates: Column
) -> DataFrame:
    """Add to each event the ``aggregates`` over the windows that contain it, or nulls if there are none.

    Aggregates are computed once per interval between consecutive window bounds, so each event joins to one
    row no matter how many windows contain it, and the events are never grouped.
    """
    intervals = materialize(split_into_cells(windows, events), "pieces")
    cell_start = F.col("cell") * to_micros(CELL_WIDTH)
    cell_end = cell_start + to_micros(CELL_WIDTH)
    bounds = intervals.select(
        "cell", F.explode(F.array(cell_start, "from_us", "to_us")).alias("from_us")
    ).distinct()
    next_bound = F.coalesce(
        F.lead("from_us").over(Window.partitionBy("cell").orderBy("from_us")), cell_end
    )
    disjoint_intervals = bounds.filter(F.col("from_us") < cell_end).withColumn(
        "to_us", next_bound
    )

    starts = disjoint_intervals.select(
        "from_us", F.timestamp_micros("from_us").alias("timestamp")
    )
    totals = (
        join_to_segments(starts, split_into_segments(intervals))
        .groupBy("from_us")
        .agg(*aggregates)
    )
    segments = materialize(
        split_into_segments(disjoint_intervals.join(totals, "from_us", "left")),
        "tiling",
    )
    joined = _with_segment_keys(events, segments, "left").join(
        segments.withColumn("_holds", F.lit(True)), list(SEGMENT_KEYS), "left"
    )
    return joined.filter(F.col("_holds") | F.col("level").isNull()).drop(
        *SEGMENT_KEYS, "_holds"
    )


def _with_segment_keys(events: DataFrame, segments: DataFrame, how: str) -> DataFrame:
    """Add segment join keys to each event, with one row per level that ``segments`` has in its cell."""
    levels = segments.select("cell", "level").distinct()
    with_levels = events.withColumn("cell", window_index("timestamp", CELL_WIDTH)).join(
        levels, "cell", how
    )
    return with_levels.withColumn(
        "slot",
        _shift_right(
            F.pmod(F.unix_micros("timestamp"), F.lit(to_micros(CELL_WIDTH))),
            F.col("level"),
        ),
    )


def _shift_right(value: Column, bits: Column) -> Column:
    return F.call_function("shiftright", value, bits)


def find_window_gaps(windows: DataFrame) -> DataFrame:
    """Return the maximal uncovered intervals between the first and last window, as windows."""
    starts = (
        windows.filter(F.col("window_start") < F.col("window_end"))
        .groupBy("window_start")
        .agg(F.max("window_end").alias("window_end"))
    )
    with_prior_max_end = with_history_aggregates(
        materialize(starts, "window-starts"),
        [],
        [F.unix_micros("window_start")],
        reach=greatest(F.col("window_end")),
    )
    return with_prior_max_end.filter(F.col("reach") < F.col("window_start")).select(
        F.col("reach").alias("window_start"), F.col("window_start").alias("window_end")
    )
