"""Total order: global sort, 0-based positions and ordered output files.

A global sort range-partitions rows by sampled key boundaries, so a popular key
prefix is spread over as many ranges as its share needs. Positions come from the
sorted partitions themselves: the sorted data is checkpointed to the shared folder
(which also cuts the lineage, so a lost executor recomputes from the checkpoint),
each partition's row count is taken, and a partition's rows are numbered from the
sum of the counts before it. Only one count per partition reaches a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchcraft.session import shared_dir


def sorted_checkpoint(df: DataFrame, order: Sequence[Column], partitions: int | None = None) -> DataFrame:
    """`df` range-partitioned and sorted by `order`, materialized as a reliable checkpoint."""
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    return ranged.checkpoint(eager=True)


def with_position(sorted_df: DataFrame, col: str = "position") -> DataFrame:
    """Add the 0-based global position to a checkpointed, range-sorted DataFrame.

    monotonically_increasing_id() is (partition index << 33) + row index within the
    partition, so the row index is recovered exactly and offset by the rows of all
    earlier partitions.
    """
    tagged = sorted_df.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    # One row per partition: a single-task window over them is small.
    offsets = counts.withColumn(
        "_offset", F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_pid", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(col, F.col("_offset") + local)
        .drop("_pid", "_mid", "_offset")
    )


def write_ordered(df: DataFrame, path: str) -> None:
    """Write a range-sorted DataFrame so that its files, read in file-name order, hold
    the rows in order (one file per non-empty partition, named by partition index)."""
    df.write.mode("errorifexists").parquet(path)


def read_in_file_order(spark, path: str) -> DataFrame:
    """Rows of ordered files with (file name, row index within the file) for checks."""
    df = spark.read.parquet(path)
    return df.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
