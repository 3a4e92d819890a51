"""Folders of written tables on the cluster's storage, and tables published in whole versions."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _path(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return fs.exists(p)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in `path`, sorted; none if it is missing."""
    fs, p = _path(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()) if fs.exists(p) else []


def complete_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in `path` whose write has ended, sorted."""
    fs, p = _path(spark, f"{path}/*/_SUCCESS")
    return sorted(s.getPath().getParent().getName() for s in fs.globStatus(p) or [])


def publish(root: str, tables: dict[str, DataFrame]) -> str:
    """Write tables as a new version under `root`, make it the current one, and return its folder.

    The tables become current together, by one marker that is written last. A run that stops
    before leaves the earlier version current, and can be repeated.
    """
    spark = next(iter(tables.values())).sparkSession
    version = f"{root}/versions/{uuid.uuid4().hex}"
    for name, table in tables.items():
        table.write.parquet(f"{version}/{name}")
    _make_current(spark, root, version)
    return version


def _make_current(spark: SparkSession, root: str, version: str) -> None:
    earlier = list_children(spark, f"{root}/current")
    number = int(earlier[-1]) + 1 if earlier else 0
    spark.createDataFrame([(version,)], "value string").coalesce(1).write.text(f"{root}/current/{number:012d}")


def current_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the version that readers should use; None before the first."""
    markers = complete_children(spark, f"{root}/current")
    return spark.read.text(f"{root}/current/{markers[-1]}").first()[0] if markers else None
