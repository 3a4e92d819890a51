"""Exact per-group medians without gathering a group's values in one task.

An approximate quantile sketch (rank error 1/accuracy) brackets the middle ranks of
each group; one more pass counts the values below the bracket and keeps only the
distinct values inside it with their multiplicities. The exact middle values are
then read off that short cumulative list. The bracket holds about 6/accuracy of a
group's rows, so even a group with a third of all rows contributes a small list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(df: DataFrame, keys: Sequence[str], value: str, out: str = "median", accuracy: int = 10000) -> DataFrame:
    """(keys..., n, median): the middle value, or the mean of the two middle values."""
    delta = 3.0 / accuracy
    bounds = df.groupBy(*keys).agg(
        F.count(value).alias("_n"),
        F.percentile_approx(value, [max(0.0, 0.5 - delta), min(1.0, 0.5 + delta)], accuracy).alias("_b"),
        F.min(value).alias("_min"),
        F.max(value).alias("_max"),
    )
    # Widen to the extremes when the bracket might not contain the middle ranks.
    bounds = bounds.select(
        *keys,
        "_n",
        F.when(F.col("_n") * delta <= 1, F.col("_min")).otherwise(F.col("_b")[0]).alias("_lo"),
        F.when(F.col("_n") * delta <= 1, F.col("_max")).otherwise(F.col("_b")[1]).alias("_hi"),
    )
    rows = df.select(*keys, value).filter(F.col(value).isNotNull()).join(bounds, list(keys))
    below = bounds.join(
        rows.groupBy(*keys).agg(F.count_if(F.col(value) < F.col("_lo")).alias("_below")), list(keys)
    )
    inside = (
        rows.filter((F.col(value) >= F.col("_lo")) & (F.col(value) <= F.col("_hi")))
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias("_c"))
        .join(below, list(keys))
    )
    # Cumulative counts over the distinct values of the bracket, after those below it.
    w = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = inside.withColumn("_cum", F.col("_below") + F.sum("_c").over(w))
    lo_rank = F.floor((F.col("_n") + 1) / 2)
    hi_rank = F.ceil((F.col("_n") + 1) / 2)
    return inside.groupBy(*keys).agg(
        F.first("_n").alias("n"),
        ((F.min(F.when(F.col("_cum") >= lo_rank, F.col(value))) + F.min(F.when(F.col("_cum") >= hi_rank, F.col(value))))
         / 2.0).cast("double").alias(out),
    )
