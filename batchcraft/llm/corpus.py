"""Reading the corpus tables and small helpers that several operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchcraft.session import shared_dir
from batchcraft.sources.tables import table_path

# What separates words: the blank and the control characters from tab to carriage return.
WORD_BREAK = r"[\x20\x09-\x0D]+"

# A DataFrame of at most so many rows may be sent to every executor.
BROADCAST_ROWS = 100_000


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for a null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), "")


def all_columns(df: DataFrame) -> list[Column]:
    """The columns in their order, whatever characters their names have."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]


def checkpointed(df: DataFrame) -> DataFrame:
    """`df` computed once and kept in the cluster's shared folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def lookup(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """A checkpointed lookup side of a join, broadcast if its counted rows are few.

    A larger one is joined as Spark sees fit, by a shuffle if need be.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
