"""Sessionization that stays parallel when one key holds a large share of the rows.

A plain `Window.partitionBy(key).orderBy(ts)` sends every row of a key to one task;
a crawler that makes a tenth of all requests would then be sorted by a single task.
Here rows are windowed per (key, time bucket) instead, and the buckets are stitched
together from one summary row per (key, bucket):

1. Within each (key, bucket), a row opens a local piece when the gap to its
   predecessor exceeds the session gap (or it is the bucket's first row).
2. Per (key, bucket): first and last time, the start of the last piece, the number of
   pieces, and the carried columns of the last row.
3. Per key over its bucket summaries (one row per active bucket, small even for a hot
   key): the bucket's first piece continues the previous bucket's last session when
   the gap between them is within the session gap, so its session start is the most
   recent session start seen before it.
4. Each row is joined to its bucket's summary to get its session start and, for the
   bucket's first row, its predecessor within the session.

The result equals a per-key window over all rows, and the aggregates that follow
(count, min, max, count distinct) are partial aggregations, so a session holding a
large share of the rows is still reduced in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a timestamp_ntz."""
    return F.timestamp_diff("MICROSECOND", _epoch(), ts)


def from_epoch_micros(us: Column) -> Column:
    return F.timestamp_add("MICROSECOND", us, _epoch())


def _sessionize_stretches(df: DataFrame, key: str, start: str, end: str, gap_us: int) -> DataFrame:
    w = Window.partitionBy(key).orderBy(start, end)
    reached = F.max(end).over(w.rowsBetween(Window.unboundedPreceding, -1))
    new = reached.isNull() | (F.timestamp_diff("MICROSECOND", reached, F.col(start)) > gap_us)
    rows = df.filter(F.col(key).isNotNull() & F.col(start).isNotNull()).withColumn("_new", new)
    begun = F.max(F.when(F.col("_new"), F.col(start))).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.withColumn("session_start", begun).drop("_new")


def sessionize(
    df: DataFrame,
    key: str,
    ts: str,
    gap_seconds: int,
    order: Sequence[str] = (),
    carry: Sequence[str] = (),
    bucket_seconds: int = 3600,
    until: str | None = None,
) -> DataFrame:
    """Add `session_start` (timestamp_ntz) to every row of `df`.

    A new session starts for `key` when the gap to the previous row (by `ts`) exceeds
    `gap_seconds`; rows exactly `gap_seconds` apart stay together. For every column c in
    `carry`, `prev_<c>` holds c of the previous row of the same session in the order
    (`ts`, *`order`), null for a session's first row.

    Rows that sum up a stretch of a key's time name the column of its end in `until`; `carry`
    does not apply to them. One task puts all rows of a key in order then, so sum up stretches
    whose number follows the time covered, such as half hours, and not the traffic.
    """
    gap_us = gap_seconds * 1_000_000
    if until is not None:
        return _sessionize_stretches(df, key, ts, until, gap_us)
    bucket_us = bucket_seconds * 1_000_000
    # The order of rows at the same time matters only for what is carried; without that, its columns need not be shuffled.
    order = order if carry else ()
    t = "_t_us"
    rows = df.withColumn(t, epoch_micros(F.col(ts))).withColumn("_bucket", F.floor(F.col(t) / F.lit(bucket_us)))

    w_in = Window.partitionBy(key, "_bucket").orderBy(F.col(t), *[F.col(c) for c in order])
    w_run = w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_t = F.lag(t).over(w_in)
    rows = rows.withColumn("_brk", prev_t.isNull() | ((F.col(t) - prev_t) > gap_us))
    rows = rows.withColumn("_piece_start", F.max(F.when(F.col("_brk"), F.col(t))).over(w_run))
    rows = rows.withColumn("_first_piece", F.sum(F.col("_brk").cast("int")).over(w_run) == 1)
    rows = rows.withColumn("_first_row", prev_t.isNull())
    for c in carry:
        rows = rows.withColumn(f"_lag_{c}", F.lag(c).over(w_in))

    last_order = F.struct(F.col(t), *[F.col(c) for c in order])
    summary = rows.groupBy(key, "_bucket").agg(
        F.min(t).alias("_first_t"),
        F.max(t).alias("_last_t"),
        F.max("_piece_start").alias("_last_piece"),
        F.sum(F.col("_brk").cast("int")).alias("_pieces"),
        *[F.max_by(F.col(c), last_order).alias(f"_last_{c}") for c in carry],
    )
    w_key = Window.partitionBy(key).orderBy("_bucket")
    prev_last = F.lag("_last_t").over(w_key)
    summary = summary.withColumn("_cont", prev_last.isNotNull() & ((F.col("_first_t") - prev_last) <= gap_us))
    summary = summary.withColumn("_event1", F.when(~F.col("_cont"), F.col("_first_t")))
    summary = summary.withColumn(
        "_v", F.coalesce(F.when(F.col("_pieces") > 1, F.col("_last_piece")), F.col("_event1"))
    )
    tail_prev = F.last("_v", ignorenulls=True).over(w_key.rowsBetween(Window.unboundedPreceding, -1))
    summary = summary.withColumn("_start_first", F.coalesce(F.col("_event1"), tail_prev))
    for c in carry:
        summary = summary.withColumn(f"_carry_{c}", F.when(F.col("_cont"), F.lag(f"_last_{c}").over(w_key)))
    summary = summary.select(key, "_bucket", "_start_first", *[f"_carry_{c}" for c in carry])

    out = rows.join(summary, [key, "_bucket"])
    out = out.withColumn(
        "session_start",
        from_epoch_micros(F.when(F.col("_first_piece"), F.col("_start_first")).otherwise(F.col("_piece_start"))),
    )
    for c in carry:
        out = out.withColumn(
            f"prev_{c}",
            F.when(F.col("_first_row"), F.col(f"_carry_{c}")).when(~F.col("_brk"), F.col(f"_lag_{c}")),
        )
    internal = [t, "_bucket", "_brk", "_piece_start", "_first_piece", "_first_row", "_start_first"]
    internal += [f"_lag_{c}" for c in carry] + [f"_carry_{c}" for c in carry]
    return out.drop(*internal)
