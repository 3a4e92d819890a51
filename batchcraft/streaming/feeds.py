"""Continuous table maintenance from change and result feeds.

Each job reads its feed as a file stream and, per micro-batch in `foreachBatch`,
derives the table version for that batch id from the previous version and the batch
(`state.VersionedTable`), so a replayed batch recomputes the same version and the
final table does not depend on how the feed was cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchcraft.functions.weather import counting_reading, field, int_field
from batchcraft.plans.accounts import ACCOUNT_COLUMNS, merge_changes
from batchcraft.plans.crawl import CRAWLDB_COLUMNS, fold_fetches, merge_states
from batchcraft.session import output_dir
from batchcraft.sources.tables import SCHEMAS, read_table, stream_table
from batchcraft.streaming.state import BatchFolders, VersionedTable


def read_feed(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """The parquet files of `table` landing in `folder`, as a stream."""
    stream = spark.readStream.schema(SCHEMAS[table]).option("pathGlobFilter", f"{table}*.parquet")
    return (stream.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else stream).parquet(folder)


class FeedJob:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.table = VersionedTable(spark, f"{self.root}/table")
        self.log = BatchFolders(spark, f"{self.root}/log")

    def update(self, batch: DataFrame, batch_id: int) -> None:
        raise NotImplementedError

    def run(self, stream: DataFrame, available_now: bool = True):
        q = stream.writeStream.foreachBatch(self.update).option("checkpointLocation", f"{self.root}/checkpoint")
        q = q.trigger(availableNow=True) if available_now else q
        return q.start()

    def current(self) -> DataFrame | None:
        return self.table.current()


class AccountFeedJob(FeedJob):
    """Accounts kept current from the change feed, whatever the arrival order.

    Each batch's changes are logged; the accounts the batch touches are rebuilt from the
    initial snapshot row and all their logged changes (in change_seq order, copies
    once), and every other account is carried over unchanged. A change that arrives
    after a later change of the same account therefore still takes its place."""

    def __init__(self, spark: SparkSession, root: str, snapshot: DataFrame):
        super().__init__(spark, root)
        self.snapshot = snapshot

    def update(self, batch: DataFrame, batch_id: int) -> None:
        self.log.write("changes", batch, batch_id)
        touched = batch.select("account_id").distinct()
        changes = self.log.read("changes", SCHEMAS["account_updates"], before=batch_id + 1).drop("batch")
        changes = changes.join(touched, "account_id", "left_semi")
        base = self.snapshot.join(touched, "account_id", "left_semi")
        rebuilt = merge_changes(base, changes).select(*ACCOUNT_COLUMNS)
        previous = self.table.previous(batch_id, "", initial=self.snapshot.select(*ACCOUNT_COLUMNS))
        kept = previous.join(touched, "account_id", "left_anti")
        self.table.write(kept.unionByName(rebuilt), batch_id)


class CrawlFeedJob(FeedJob):
    """The crawl database folded from a stream of fetch results, in any order: each batch
    is folded into per-URL states and merged with the previous version; the latest
    fetch wins by (fetched_at, fetch_id), not by arrival."""

    def update(self, batch: DataFrame, batch_id: int) -> None:
        folded = fold_fetches(batch)
        v = self.table.latest_before(batch_id)
        merged = folded if v is None else merge_states(self.table.read_version(v), folded)
        self.table.write(merged, batch_id)

    def result(self) -> DataFrame:
        cur = self.current()
        return cur.select(*CRAWLDB_COLUMNS) if cur is not None else None


class WeatherExtremesJob(FeedJob):
    """Daily minimum and maximum valid temperature per station, updated in place.

    Lines repeated with the same (source_file, line_no) count once: positions of the
    lines already counted are logged and each batch's positions are anti-joined with
    that log (the log grows with the number of distinct lines). Touched (station, day)
    rows are merged with the batch's partial aggregates; old days may still change."""

    schema = "station_id string, day date, min_temp_c double, max_temp_c double, readings bigint"

    def update(self, batch: DataFrame, batch_id: int) -> None:
        line = F.col("line")
        readings = batch.dropDuplicates(["source_file", "line_no"]).filter(counting_reading(line)).select(
            "source_file", "line_no",
            F.concat(field(line, 1, 6), F.lit("-"), field(line, 7, 5)).alias("station_id"),
            F.try_to_date(field(line, 12, 8), "yyyyMMdd").alias("day"),
            (int_field(line, 43, 5) / 10.0).alias("t"),
        )
        seen = self.log.read("seen", "source_file string, line_no bigint", before=batch_id).drop("batch")
        new = readings.join(seen, ["source_file", "line_no"], "left_anti").filter(F.col("day").isNotNull())
        new = new.persist()
        self.log.write("seen", new.select("source_file", "line_no"), batch_id)
        partial = new.groupBy("station_id", "day").agg(
            F.min("t").alias("min_temp_c"), F.max("t").alias("max_temp_c"), F.count(F.lit(1)).alias("readings")
        )
        previous = self.table.previous(batch_id, self.schema)
        merged = previous.unionByName(partial).groupBy("station_id", "day").agg(
            F.min("min_temp_c").alias("min_temp_c"),
            F.max("max_temp_c").alias("max_temp_c"),
            F.sum("readings").cast("bigint").alias("readings"),
        )
        self.table.write(merged, batch_id)
        new.unpersist()

    def result(self) -> DataFrame:
        cur = self.current()
        return cur if cur is not None else self.spark.createDataFrame([], self.schema)


# Job functions of (spark, tables_dir): each feed table in `tables_dir` read as a stream
# and run to the end of the available input.


def account_updates_stream_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    job = AccountFeedJob(spark, output_dir(spark, "accounts_stream"), read_table(spark, tables_dir, "accounts"))
    job.run(stream_table(spark, tables_dir, "account_updates")).awaitTermination()
    current = job.current()
    return current if current is not None else read_table(spark, tables_dir, "accounts")


def crawl_fetch_stream_update_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    job = CrawlFeedJob(spark, output_dir(spark, "crawldb_stream"))
    job.run(stream_table(spark, tables_dir, "crawl_fetches")).awaitTermination()
    return job.result()


def weather_daily_extremes_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    job = WeatherExtremesJob(spark, output_dir(spark, "weather_extremes"))
    job.run(stream_table(spark, tables_dir, "weather_records")).awaitTermination()
    return job.result()
