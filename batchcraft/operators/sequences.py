"""Previous rows and running totals per key that stay parallel when one key is hot.

A window over a key's whole history sorts all its rows in one task. Here rows are
windowed per (key, day), and each day takes over from the days before it through one
summary row per (key, day). The results equal those of the plain window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _day(order: Sequence[str]) -> Column:
    return F.to_date(F.col(order[0]))


def with_previous(df: DataFrame, key: str, order: Sequence[str], carry: Sequence[str]) -> DataFrame:
    """Add `previous`, a struct of the columns `carry` of the key's row before; null for its first row.

    `order` starts with a timestamp and must not tie within a key. `key` must not be null.
    """
    rows = df.withColumn("_day", _day(order))
    carried = F.struct(*carry)
    last = rows.groupBy(key, "_day").agg(F.max_by(carried, F.struct(*order)).alias("_last"))
    before = last.select(key, "_day", F.lag("_last").over(Window.partitionBy(key).orderBy("_day")).alias("_before"))
    within = F.lag(carried).over(Window.partitionBy(key, "_day").orderBy(*order))
    joined = rows.withColumn("_within", within).join(before, [key, "_day"])
    return joined.withColumn("previous", F.coalesce("_within", "_before")).drop("_day", "_within", "_before")


def with_running_total(df: DataFrame, key: str, order: Sequence[str], value: Column, name: str) -> DataFrame:
    """Add `name`, the sum of `value` over the key's rows up to and including this one.

    `order` starts with a timestamp and must not tie within a key. `key` must not be null.
    """
    rows = df.withColumn("_day", _day(order)).withColumn("_value", value.cast("bigint"))
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(key, "_day").agg(F.sum("_value").alias("_total"))
    offsets = totals.select(key, "_day", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    so_far = Window.partitionBy(key, "_day").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = rows.withColumn("_within", F.sum("_value").over(so_far)).join(offsets, [key, "_day"])
    return joined.withColumn(name, F.col("_offset") + F.col("_within")).drop("_day", "_value", "_within", "_offset")
