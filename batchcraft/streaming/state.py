"""Exactly-once micro-batch outputs for Structured Streaming's foreachBatch sink.

Spark replays a micro-batch after a failure with the same batch id and the same
input (the source offsets are in the query checkpoint). Every output here is keyed
by that id, so a replay rewrites exactly what the failed attempt wrote:

* `BatchFolders`: append-style outputs, one folder `name/batch=<id>` per micro-batch,
  overwritten on replay; readers see the union of the batch folders.
* `VersionedTable`: a table whose version `v=<id>` is computed from the latest version
  before `<id>` plus the batch, so replaying batch `<id>` recomputes the same version.

All folders live under the query's checkpoint folder on shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchcraft.sources.storage import complete_children


def batch_ids(spark: SparkSession, path: str) -> list[int]:
    """Ids of the committed batch folders (those holding a _SUCCESS marker) under `path`."""
    names = complete_children(spark, path)
    return sorted(int(name.split("=", 1)[1]) for name in names if name.startswith("batch="))


class BatchFolders:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, name: str, df: DataFrame, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
        if partition_by:
            # Few files per partition value, but no task gets more than Spark's target size.
            writer = df.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by)
        else:
            writer = df.write.mode("overwrite")
        writer.parquet(f"{self.path(name)}/batch={batch_id}")

    def read(self, name: str, schema: str, before: int | None = None) -> DataFrame:
        """Union of the batch folders of `name` (optionally only batches before `before`),
        with a `batch` column; empty with `schema` when nothing was written yet."""
        ids = batch_ids(self.spark, self.path(name))
        if before is not None:
            ids = [i for i in ids if i < before]
        full = f"{schema}, batch bigint"
        if not ids:
            return self.spark.createDataFrame([], full)
        df = self.spark.read.schema(full).option("basePath", self.path(name)).parquet(self.path(name))
        return df.filter(F.col("batch").isin(ids))


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def latest_before(self, batch_id: int) -> int | None:
        ids = [i for i in batch_ids(self.spark, self.root) if i < batch_id]
        return ids[-1] if ids else None

    def read_version(self, version: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/batch={version}")

    def previous(self, batch_id: int, schema: str, initial: DataFrame | None = None) -> DataFrame:
        """The table as of just before `batch_id` (the initial table before any batch)."""
        v = self.latest_before(batch_id)
        if v is not None:
            return self.read_version(v)
        if initial is not None:
            return initial
        return self.spark.createDataFrame([], schema)

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/batch={batch_id}")

    def current(self) -> DataFrame | None:
        ids = batch_ids(self.spark, self.root)
        return self.read_version(ids[-1]) if ids else None
