"""Bounded-memory summaries: heavy hitters, distinct counts and quantiles.

Distinct counts use Spark's HyperLogLog sketches (`hll_sketch_agg`), whose per-group
states merge with `hll_union_agg`; quantiles use `percentile_approx`, whose rank error
is at most 1/accuracy of the group size. Heavy hitters use Misra-Gries summaries
computed per partition in Arrow batches and merged by a partial aggregation.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _misra_gries(batches, column: str, k: int):
    """Misra-Gries summary with k counters over an iterator of pandas batches.

    Each batch is counted exactly (a summary with no error) and merged into the
    running summary; when more than k items remain, the (k+1)-th largest counter is
    subtracted from all and non-positive counters are dropped. Every estimate is at
    most the true count and at least the true count minus n/(k+1). Memory holds k
    counters plus one batch. A final row with a null item carries the row count.
    """
    summary = pd.Series(dtype="int64")
    rows = 0
    for pdf in batches:
        values = pdf[column].dropna()
        rows += len(values)
        merged = summary.add(values.value_counts(), fill_value=0)
        if len(merged) > k:
            cut = merged.nlargest(k + 1).iloc[-1]
            merged = merged - cut
            merged = merged[merged > 0]
        summary = merged.astype("int64")
    out = pd.DataFrame({"item": summary.index.astype(object), "est": summary.values.astype("int64")})
    yield pd.concat([out, pd.DataFrame({"item": [None], "est": [rows]})], ignore_index=True)


def heavy_hitters(df: DataFrame, column: str, min_share: float, report_share: float, k: int | None = None) -> DataFrame:
    """(item, est_hits) for every item of `column` holding at least `min_share` of the
    non-null rows; items below `report_share` of them are never reported.

    Pass 1 builds per-partition Misra-Gries summaries (memory bound k, independent of
    the number of distinct items) and sums them; an item's summed estimate is within
    n/(k+1) below its true count. Candidates are the items whose estimate reaches the
    midpoint threshold minus that error bound; pass 2 counts only the candidates,
    exactly, through a broadcast semi join (the candidate set holds at most
    1/(threshold - error) items), and the midpoint threshold is applied to exact counts.
    """
    if k is None:
        k = int(4 / (min_share - report_share)) + 1
    values = df.select(F.col(column).alias("item")).filter(F.col("item").isNotNull())
    summaries = values.mapInPandas(lambda it: _misra_gries(it, "item", k), "item string, est long")
    # At most (partitions x k) rows: kept so the candidate pass does not redo the summaries.
    merged = summaries.groupBy("item").agg(F.sum("est").alias("est")).persist()
    n = merged.filter(F.col("item").isNull()).select("est")
    total = n.first()
    n_rows = int(total[0]) if total and total[0] is not None else 0
    if n_rows == 0:
        return df.sparkSession.createDataFrame([], "item string, est_hits long")
    threshold = (min_share + report_share) / 2 * n_rows
    floor = threshold - n_rows / (k + 1)
    candidates = merged.filter(F.col("item").isNotNull() & (F.col("est") >= floor)).select("item")
    exact = values.join(F.broadcast(candidates), "item", "left_semi").groupBy("item").agg(F.count(F.lit(1)).alias("est_hits"))
    return exact.filter(F.col("est_hits") >= threshold)
