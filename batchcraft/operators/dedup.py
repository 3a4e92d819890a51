"""Keeping one row per key.

`dropDuplicates` plans as an aggregation whose buffers hold the non-key columns; for
string columns that is a sort-based aggregation which also sorts every input
partition before the shuffle, although copies are rare and the partial step removes
almost nothing. Numbering the rows of each key in a window shuffles the rows once and
sorts them once, after the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column] = ()) -> DataFrame:
    """One row per key: the first in `order` (ties and an empty order keep any one row)."""
    w = Window.partitionBy(*keys).orderBy(*(order or [F.col(k) for k in keys]))
    return df.withColumn("_first", F.row_number().over(w)).filter(F.col("_first") == 1).drop("_first")
