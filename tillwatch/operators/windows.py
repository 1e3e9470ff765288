"""Exact running sums and trailing counts that keep tasks balanced under data skew.

A regular window sends a whole group to one task. Here, skewed groups are detected by sampling and
split into segments by sort key. Windows then run per segment, and a small table of segment totals
provides the offset from earlier segments. Sampling affects only the boundaries, never the results,
and data without skewed groups uses a regular window.

The input is evaluated more than once, so it must be deterministic.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    get,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from tillwatch.frames import create_small_df
from tillwatch.functions.columns import array_literal, random_bits

SEGMENT_ROWS = 50_000

_SAMPLES_PER_SEGMENT = 16
# Caps both broadcasts: each boundary, and each shifted copy of it, gives at most three segments.
_MAX_CUTS = 32_768
_TIE_SALTS = 4096

# Window partition keys for trailing counts. Skewed groups are further partitioned by segment, and
# each row with a null key gets its own partition.
_TIMELINE_KEYS = ["_key", "_alone"]
_SALTED_SEGMENT_KEYS = [*_TIMELINE_KEYS, "_segment", "_salt"]


class _SegmentBoundaries(NamedTuple):
    """Sorted boundaries per skewed group: ``values[_start:_stop]`` for its row in ``groups``."""

    groups: DataFrame
    values: list


def running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Column,
    sums: Mapping[str, Column],
    segment_rows: int = SEGMENT_ROWS,
) -> DataFrame:
    """Add each inclusive running sum as ``<name>`` and its group total as ``total_<name>``.

    ``order`` must be non-null and unique within a group: aggregate tied rows first.
    """
    rows = df.withColumns(
        {"_order": order, **{f"_add_{n}": expr for n, expr in sums.items()}}
    )
    bounds = _find_segment_boundaries(rows, keys, [*keys, "_order"], segment_rows)
    if bounds is not None:
        rows = _with_segment(rows.join(bounds.groups, list(keys), "left"), bounds)
        rows = _with_segment_offsets(rows, keys, list(sums))

    window = Window.partitionBy(
        *keys, *([] if bounds is None else ["_segment"])
    ).orderBy("_order")
    running = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    unbounded = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    results = {}
    for name in sums:
        expr = F.sum(f"_add_{name}")
        if bounds is None:
            results[name], results[f"total_{name}"] = expr.over(running), expr.over(
                unbounded
            )
        else:
            results[name] = col(f"_carried_{name}") + expr.over(running)
            results[f"total_{name}"] = coalesce(f"_total_{name}", expr.over(unbounded))
    return rows.withColumns(results).select(*df.columns, *results)


def trailing_counts(
    df: DataFrame,
    key: Column,
    event_time: Column,
    spans: Mapping[str, int],
    identity: str,
    segment_rows: int = SEGMENT_ROWS,
) -> DataFrame:
    """Add, per named span, the count of same-key rows in ``[event_time - span, event_time)``.

    ``event_time`` is an integer and ``identity`` names a unique id column. A row with a null key
    or event time gets a count of 0 and is excluded from other rows' counts.

    Each count is the difference of two expanding frames, because Spark recomputes a sliding frame
    for every row. In a segmented group a span may start in another segment, so each row also emits
    a -1 event when it expires, and the count is the sum of the earlier events' weights.
    """
    if min(spans.values()) <= 0:
        raise ValueError("a window must have a positive length")
    is_valid = key.isNotNull() & event_time.isNotNull()
    rows = df.withColumns(
        {
            "_key": when(is_valid, key),
            "_alone": when(is_valid, 0).otherwise(xxhash64(identity)),
            "_order": when(is_valid, event_time).otherwise(0).cast("bigint"),
        }
    )
    bounds = _find_segment_boundaries(
        rows, _TIMELINE_KEYS, [identity], segment_rows, spans.values()
    )
    if bounds is None:
        counts = {
            name: _sum_preceding_weights(_TIMELINE_KEYS, 0)
            - _sum_preceding_weights(_TIMELINE_KEYS, n)
            for name, n in spans.items()
        }
        with_counts = rows.withColumns(counts)
    else:
        with_counts = _count_marks(
            _build_window_events(rows, bounds, spans, identity), spans
        )
    return with_counts.select(*df.drop(*spans).columns, *spans)


def _sum_preceding_weights(
    keys: Sequence[str], gap: int, weight: Column | int = 1
) -> Column:
    """Sum ``weight`` over group rows whose ``_order`` is more than ``gap`` below this row's."""
    window = Window.partitionBy(*keys).orderBy("_order")
    preceding = window.rangeBetween(Window.unboundedPreceding, -gap - 1)
    return coalesce(F.sum(lit(weight)).over(preceding), lit(0))


def _build_window_events(
    rows: DataFrame, bounds: _SegmentBoundaries, spans: Mapping[str, int], identity: str
) -> DataFrame:
    """Emit a +1 event per row, plus a -1 expiry per span in skewed groups, and assign segments."""
    delay = col("_delay")
    delays = when(col("_start").isNull(), lit([0])).otherwise(
        lit([0, *sorted(set(spans.values()))])
    )
    weights = {
        f"_add_{name}": when(delay == 0, 1).when(delay == span, -1).otherwise(0)
        for name, span in spans.items()
    }
    events = (
        rows.join(bounds.groups, _TIMELINE_KEYS, "left")
        .withColumn("_delay", explode(delays))
        .withColumns({"_order": col("_order") + delay, **weights})
    )
    # Events on a boundary share a timestamp and don't count each other, so they can be salted.
    salt = when(col("_segment") % 2 == 1, pmod(xxhash64(identity), lit(_TIE_SALTS)))
    return _with_segment(events, bounds).withColumn("_salt", salt)


def _count_marks(marks: DataFrame, spans: Mapping[str, int]) -> DataFrame:
    counts = {}
    for name, span in spans.items():
        expiry_offset = when(
            col("_segment").isNull(),
            -_sum_preceding_weights(_SALTED_SEGMENT_KEYS, span),
        )
        offset = expiry_offset.otherwise(col(f"_carried_{name}"))
        counts[name] = (
            _sum_preceding_weights(_SALTED_SEGMENT_KEYS, 0, col(f"_add_{name}"))
            + offset
        )
    with_offsets = _with_segment_offsets(marks, _TIMELINE_KEYS, list(spans))
    return with_offsets.withColumns(counts).filter(col("_delay") == 0)


def _find_segment_boundaries(
    rows: DataFrame,
    keys: Sequence[str],
    identity: Sequence[str],
    segment_rows: int,
    expiry_delays: Collection[int] = (),
) -> _SegmentBoundaries | None:
    """Find boundaries for groups over roughly ``segment_rows`` rows, or None if there are none.

    The sample is a deterministic filter, which Spark pushes below a ``distinct`` into the scan.
    Before any sorting, the sampling rate is lowered until it gives at most ``_MAX_CUTS`` boundaries.
    Each boundary is repeated after each of ``expiry_delays``, because a burst of rows causes a
    matching burst of expiry events.
    """
    stride = max(1, segment_rows // _SAMPLES_PER_SEGMENT)
    step = segment_rows // stride
    while True:
        sample = rows.filter(random_bits("segments", 0, *identity) % stride == 0)
        num_bounds = (
            sample.groupBy(*keys)
            .count()
            .agg(F.sum(floor(col("count") / step)))
            .first()[0]
        )
        if not num_bounds:
            return None
        if num_bounds <= _MAX_CUTS:
            break
        stride *= math.ceil(num_bounds / _MAX_CUTS)

    row_num = row_number().over(Window.partitionBy(*keys).orderBy("_order"))
    bounds_df = sample.select(
        *keys, "_order", (row_num % step == 0).alias("_is_cut")
    ).filter("_is_cut")
    by_group = defaultdict(set)
    for row in bounds_df.collect():
        by_group[row[: len(keys)]].update(
            row["_order"] + delay for delay in (0, *expiry_delays)
        )
    groups, values = [], []
    for group, group_bounds in by_group.items():
        groups.append((*group, len(values), len(values) + len(group_bounds)))
        values += sorted(group_bounds)
    schema = f"{rows.select(*keys).schema.toDDL()}, _start int, _stop int"
    return _SegmentBoundaries(
        broadcast(create_small_df(rows.sparkSession, groups, schema)), values
    )


def _with_segment(rows: DataFrame, bounds: _SegmentBoundaries) -> DataFrame:
    """Add ``_segment`` by binary search over the boundaries; it is null for unsegmented groups.

    Even segments lie between two boundaries. Odd segments hold the rows equal to a boundary.
    """
    order, start = col("_order"), col("_start")
    values = array_literal(bounds.values, dict(rows.dtypes)["_order"])
    steps = array_literal(
        [1 << bit for bit in reversed(range(len(bounds.values).bit_length()))], "int"
    )

    def advance(index: Column, step: Column) -> Column:
        can_advance = (index + step <= col("_stop")) & (
            get(values, index + step - 1) <= order
        )
        return when(can_advance, index + step).otherwise(index)

    def to_segment_id(index: Column) -> Column:
        on_boundary = (index > start) & (get(values, index - 1) == order)
        return 2 * index - on_boundary.cast("int")

    segment = when(start.isNotNull(), aggregate(steps, start, advance, to_segment_id))
    return rows.withColumn("_segment", segment)


def _with_segment_offsets(
    rows: DataFrame, keys: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Add each sum's offset from earlier segments and, for segmented groups, its group total."""
    segment_totals = (
        rows.filter(col("_start").isNotNull())
        .groupBy(*keys, "_segment")
        .agg(*[F.sum(f"_add_{name}").alias(name) for name in names])
    )
    window = Window.partitionBy(*keys).orderBy("_segment")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = segment_totals.select(
        *keys,
        "_segment",
        *[F.sum(name).over(preceding).alias(f"_carried_{name}") for name in names],
        *[F.sum(name).over(unbounded).alias(f"_total_{name}") for name in names],
    )
    joined = rows.join(broadcast(offsets), [*keys, "_segment"], "left")
    return joined.fillna(0, [f"_carried_{name}" for name in names])
