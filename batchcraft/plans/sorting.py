"""Sort benchmark jobs: a global sort into ordered files and its validation.

Keys are compared as unsigned bytes (Spark's order for binary values). The sort
range-partitions by boundaries sampled from the keys themselves, so a two-byte
prefix shared by a tenth of the keys is split over as many ranges as its share
needs, and the output files stay balanced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchcraft.operators.ordering import sorted_checkpoint, with_position
from batchcraft.session import output_dir
from batchcraft.sources.tables import read_table

KEY_BYTES = 10


def _good_key() -> F.Column:
    return F.octet_length("rec_key") == KEY_BYTES


def tera_sort(spark: SparkSession, records: DataFrame, out: str, partitions: int | None = None) -> DataFrame:
    """Write records with 10-byte keys in (rec_key, row_id) order under `out`/sorted and the
    others unchanged under `out`/quarantine; return the sorted rows with their position."""
    records.filter(~_good_key()).write.mode("errorifexists").parquet(f"{out}/quarantine")
    order = [F.col("rec_key").asc(), F.col("row_id").asc()]
    ranked = with_position(sorted_checkpoint(records.filter(_good_key()), order, partitions))
    ranked.select("position", "rec_key", "row_id", "payload").write.mode("errorifexists").parquet(f"{out}/sorted")
    return spark.read.parquet(f"{out}/sorted")


def _checksum_term() -> F.Column:
    data = F.concat(F.col("rec_key"), F.encode(F.col("payload"), "UTF-8"))
    return F.crc32(data).cast("decimal(20,0)")


def tera_validate(records: DataFrame) -> DataFrame:
    """Counts, key range and an order-independent checksum: the sum modulo 2^64 of the
    CRC-32 of each record's key bytes followed by its payload's UTF-8 bytes."""
    good = _good_key()
    return records.agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(~good).alias("n_bad_keys"),
        F.count_distinct(F.when(good, F.col("rec_key"))).alias("n_distinct_keys"),
        F.min(F.when(good, F.col("rec_key"))).alias("min_key"),
        F.max(F.when(good, F.col("rec_key"))).alias("max_key"),
        F.coalesce(F.sum(_checksum_term()), F.lit(0)).alias("_sum"),
    ).select(
        "n_records", "n_bad_keys", "n_distinct_keys", "min_key", "max_key",
        F.pmod(F.col("_sum"), F.lit("18446744073709551616").cast("decimal(38,0)")).cast("decimal(20,0)").alias("checksum"),
    )


def order_violations(spark: SparkSession, path: str) -> DataFrame:
    """(descending_pairs): adjacent records, in file-name order and row order within
    files, whose keys descend.

    Pairs inside a file are checked per file; pairs across a file boundary are checked
    from one (first key, last key) row per file."""
    rows = spark.read.parquet(path).select(
        "rec_key", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("i")
    )
    w = Window.partitionBy("file").orderBy("i")
    inside = rows.withColumn("prev", F.lag("rec_key").over(w)).groupBy("file").agg(
        F.count_if(F.col("prev") > F.col("rec_key")).alias("inside"),
        F.min_by("rec_key", "i").alias("first"),
        F.max_by("rec_key", "i").alias("last"),
    )
    # One row per file reaches this window.
    prev_last = F.lag("last").over(Window.orderBy("file"))
    return inside.select(
        (F.col("inside") + F.coalesce((prev_last > F.col("first")).cast("int"), F.lit(0))).alias("n")
    ).agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("descending_pairs"))


def tera_validate_sorted(spark: SparkSession, path: str) -> DataFrame:
    """tera_validate over sorted output files, with the count of descending adjacent pairs
    (both single-row aggregates, put side by side)."""
    summary = tera_validate(spark.read.parquet(path).select("rec_key", "row_id", "payload"))
    violations = order_violations(spark, path)
    return summary.withColumn("_k", F.lit(1)).join(violations.withColumn("_k", F.lit(1)), "_k").drop("_k")


def tera_sort_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tera_sort(spark, read_table(spark, tables_dir, "sort_records"), output_dir(spark, "tera_sort"))


def tera_validate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tera_validate(read_table(spark, tables_dir, "sort_records"))
