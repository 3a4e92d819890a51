"""Continuous web-log jobs on Structured Streaming.

The log is read as a file stream (new files in a folder, in arrival order) and each
micro-batch is handled in `foreachBatch`:

1. Redelivered copies are collapsed inside the batch (earliest delivery wins) and
   positions already seen in earlier batches are dropped. Seen positions are kept in
   a state table partitioned by received month; only the months holding the last
   `forget_after` are read, so the state read per batch does not grow with the history.
2. The new lines feed the job's outputs, each written per batch id (see `state`), so
   a replayed batch rewrites exactly what its failed attempt wrote.

Window results are emitted once, when final. Because the log arrives in received_at
order, once a batch has seen received_at = T, every later line has received_at >= T;
a window ending at E can then only gain lines delayed by more than the lateness
allowance when T >= E + allowance, so it is final. Finality follows arrival time, not
event time, so a server with a wrong clock cannot push other lines out.

A bounded run (a backfill, or the end of a replay) ends with `finish()`, which writes the
results of what is still open. They are kept apart from the final ones and count only until
the stream goes on: what was open then is emitted in its turn, once, when it is final.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchcraft.functions.access_log import url_path
from batchcraft.functions.timestamps import floor_to, ntz
from batchcraft.operators.ranking import top_k_per_group
from batchcraft.plans.access_log import REQUEST_COLUMNS, _PARSED, is_page, distinct_lines, with_parsed
from batchcraft.operators.sessions import sessionize
from batchcraft.sources.tables import SCHEMAS, stream_table
from batchcraft.streaming.state import BatchFolders, VersionedTable, batch_ids

SEEN_SCHEMA = "file_name string, byte_offset bigint, received_at timestamp_ntz, received_month date"


def read_log_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """The access log as a stream of the parquet files landing in `folder`.

    A micro-batch takes all new files, or at most `files_per_batch` of them.
    """
    stream = spark.readStream.schema(SCHEMAS["access_log"]).option("pathGlobFilter", "access_log*.parquet")
    return (stream.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else stream).parquet(folder)


def parse_new(lines: DataFrame) -> DataFrame:
    """Parsed distinct lines with the typed request columns and a `valid` flag."""
    p = with_parsed(lines)
    return p.select(
        "file_name", "byte_offset", "received_at", "line", F.col("p.valid").alias("valid"),
        *[F.col(f"p.{c}").alias(c) for c in _PARSED],
    ).withColumn("event_date", F.to_date("event_time"))


class LogStreamJob:
    """Shared micro-batch handling: exact de-duplication of positions across batches.

    Positions are forgotten `forget_after` their arrival, or never if that is None.
    """

    def __init__(self, spark: SparkSession, root: str, forget_after: dt.timedelta | None = dt.timedelta(days=2)):
        self.spark = spark
        self.root = root.rstrip("/")
        self.out = BatchFolders(spark, f"{self.root}/out")
        self.forget_after = forget_after

    def new_lines(self, batch: DataFrame, batch_id: int) -> DataFrame:
        lines = distinct_lines(batch).persist()
        lo = lines.agg(F.min("received_at")).first()[0]
        if lo is None:
            return lines
        seen = self.out.read("seen", SEEN_SCHEMA, before=batch_id)
        if self.forget_after is not None:
            since = lo - self.forget_after
            seen = seen.filter((F.col("received_month") >= F.lit(since.date().replace(day=1))) & (F.col("received_at") >= ntz(since)))
        new = lines.join(seen.select("file_name", "byte_offset"), ["file_name", "byte_offset"], "left_anti")
        new = new.withColumn("received_month", F.trunc(F.to_date("received_at"), "month")).persist()
        self.out.write("seen", new.select("file_name", "byte_offset", "received_at", "received_month"), batch_id,
                       ("received_month",))
        lines.unpersist()
        return new

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        new = self.new_lines(batch, batch_id)
        self.process(parse_new(new), batch_id)
        new.unpersist()

    def process(self, parsed: DataFrame, batch_id: int) -> None:
        raise NotImplementedError

    def finish(self) -> None:
        """Called after a bounded run: write the results of what is still open."""

    def results(self, schema: str) -> DataFrame:
        """Final results, and those that `finish()` wrote if no batch has followed."""
        ended = self.out.read("open_at_end", schema)
        batches = batch_ids(self.spark, self.out.path("progress"))
        ended = ended.filter(F.col("batch") == (batches[-1] if batches else -1))
        return self.out.read("emitted", schema).unionByName(ended).drop("batch")

    def run(self, stream: DataFrame, checkpoint: str | None = None, available_now: bool = True):
        query = (
            stream.writeStream.foreachBatch(self.handle)
            .option("checkpointLocation", checkpoint or f"{self.root}/checkpoint")
        )
        query = query.trigger(availableNow=True) if available_now else query
        return query.start()


class IngestJob(LogStreamJob):
    """Parsed requests (partitioned by event_date) and quarantined lines, once per position."""

    def process(self, parsed: DataFrame, batch_id: int) -> None:
        self.out.write("requests", parsed.filter("valid").select(*REQUEST_COLUMNS), batch_id, ("event_date",))
        self.out.write("quarantine", parsed.filter(~F.col("valid")).select("file_name", "byte_offset", "line"), batch_id)

    def table(self) -> DataFrame:
        schema = ", ".join(
            f"{c} {t}" for c, t in [
                ("file_name", "string"), ("byte_offset", "bigint"), ("client_ip", "string"), ("ident", "string"),
                ("user_name", "string"), ("event_time", "timestamp_ntz"), ("method", "string"), ("target", "string"),
                ("protocol", "string"), ("status", "int"), ("bytes", "bigint"), ("referer", "string"),
                ("agent", "string"), ("duration_us", "bigint"), ("received_at", "timestamp_ntz"), ("event_date", "date"),
            ]
        )
        return self.out.read("requests", schema).select(*REQUEST_COLUMNS)


def _floor_to(ts, step: dt.timedelta):
    return floor_to(ts, step)


def _us(delta: dt.timedelta) -> int:
    return int(delta.total_seconds() * 1_000_000)


class WindowJob(LogStreamJob):
    """Per-slot partial counts of on-time lines, emitted per window once it is final.

    Each batch writes its partial counts per event-time slot (and per key, for keyed
    jobs). Windows whose end plus the lateness allowance falls in (previous progress,
    current progress] became final in this batch; their slots are read back (pruned
    to that time range by the slot_month partitions), summed and emitted."""

    slot = dt.timedelta(minutes=1)
    length = dt.timedelta(minutes=1)
    slide = dt.timedelta(minutes=1)
    lateness = dt.timedelta(minutes=10)
    keys: tuple[str, ...] = ()
    partial_schema = "slot timestamp_ntz, hits bigint, server_errors bigint, slot_month date"
    progress_schema = "max_received timestamp_ntz, late_lines bigint"

    def partials(self, counted: DataFrame) -> DataFrame:
        return counted.groupBy("slot", *self.keys, "slot_month").agg(
            F.count(F.lit(1)).alias("hits"), F.count_if(F.col("status").between(500, 599)).alias("server_errors")
        )

    def emit(self, rows: DataFrame) -> DataFrame:
        """Output rows from slot partials tagged with their final window_start."""
        raise NotImplementedError

    def on_time(self, valid: DataFrame) -> DataFrame:
        return valid

    def process(self, parsed: DataFrame, batch_id: int) -> None:
        # Counts and progress both read the lines: they are parsed once, into the few columns used here.
        parsed = parsed.select("valid", "received_at", "event_time", "status", "target").persist()
        delay = F.timestamp_diff("MICROSECOND", F.col("event_time"), F.col("received_at"))
        late = delay > _us(self.lateness)
        valid = parsed.filter("valid")
        counted = self.on_time(valid.filter(~late)).withColumn("slot", _floor_to(F.col("event_time"), self.slot))
        month = F.trunc(F.to_date("slot"), "month")
        self.out.write("partials", self.partials(counted.withColumn("slot_month", month)), batch_id, ("slot_month",))
        stats = parsed.agg(
            F.max("received_at").alias("max_received"), F.count_if(F.col("valid") & late).alias("late_lines")
        ).first()
        parsed.unpersist()
        self.out.write(
            "progress",
            self.spark.createDataFrame([(stats["max_received"], stats["late_lines"])], self.progress_schema),
            batch_id,
        )
        prev = self.out.read("progress", self.progress_schema, before=batch_id).agg(F.max("max_received")).first()[0]
        seen = [t for t in (prev, stats["max_received"]) if t is not None]
        self._emit_between(prev, max(seen) if seen else None, batch_id, end_of_input=False)

    def _emit_between(self, prev, cur, batch_id: int, end_of_input: bool) -> None:
        """Emit the windows final at `cur` (all, at the end of input) but not at `prev`."""
        if cur is None and not end_of_input:
            self.out.write("emitted", self.emit(self._empty_rows()), batch_id)
            return
        wait = self.length + self.lateness
        lo = prev - wait if prev is not None else None
        hi = cur - wait if not end_of_input else None
        parts = self.out.read("partials", self.partial_schema, before=batch_id + 1)
        if lo is not None:
            first_month = (lo - self.length).date().replace(day=1)
            parts = parts.filter((F.col("slot_month") >= F.lit(first_month)) & (F.col("slot") > ntz(lo - self.length)))
        if hi is not None:
            parts = parts.filter((F.col("slot_month") <= F.lit((hi + self.length).date())) & (F.col("slot") < ntz(hi + self.length)))
        n_back = int(self.length / self.slide)
        first = _floor_to(F.col("slot"), self.slide)
        starts = F.transform(F.sequence(F.lit(0), F.lit(n_back - 1)),
                             lambda i: F.timestamp_add("MICROSECOND", -i.cast("bigint") * _us(self.slide), first))
        rows = parts.withColumn("window_start", F.explode(starts)).filter(
            F.col("slot") < F.timestamp_add("MICROSECOND", F.lit(_us(self.length)), F.col("window_start"))
        )
        if lo is not None:
            rows = rows.filter(F.col("window_start") > ntz(lo))
        if hi is not None:
            rows = rows.filter(F.col("window_start") <= ntz(hi))
        self.out.write("open_at_end" if end_of_input else "emitted", self.emit(rows), batch_id)

    def _empty_rows(self) -> DataFrame:
        return self.spark.createDataFrame([], f"{self.partial_schema}, window_start timestamp_ntz")

    def finish(self) -> None:
        progress = self.out.read("progress", self.progress_schema).agg(F.max("batch"), F.max("max_received")).first()
        if progress[0] is None:
            return
        self._emit_between(progress[1], None, int(progress[0]), end_of_input=True)

    def late_lines(self) -> int:
        return self.out.read("progress", self.progress_schema).agg(F.sum("late_lines")).first()[0] or 0


class HitsPerMinuteJob(WindowJob):
    """Requests and server errors per event-time minute (10-minute lateness allowance)."""

    result_schema = "window_start timestamp_ntz, hits bigint, server_errors bigint"

    def emit(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy("window_start").agg(
            F.sum("hits").cast("bigint").alias("hits"), F.sum("server_errors").cast("bigint").alias("server_errors")
        )

    def result(self) -> DataFrame:
        return self.results(self.result_schema)


class ErrorAlertsJob(HitsPerMinuteJob):
    """Alerts for 5-minute windows with at least `min_hits` requests and a server-error
    share of at least `min_share`."""

    length = dt.timedelta(minutes=5)
    slide = dt.timedelta(minutes=5)
    min_hits = 20
    min_share = 0.2
    result_schema = "window_start timestamp_ntz, hits bigint, server_errors bigint, error_share double"

    def emit(self, rows: DataFrame) -> DataFrame:
        share = F.col("server_errors") / F.col("hits")
        return (
            super().emit(rows)
            .filter((F.col("hits") >= self.min_hits) & (share >= self.min_share))
            .withColumn("error_share", share)
        )


class TopPathsSlidingJob(WindowJob):
    """The k most requested paths per one-hour window sliding every 15 minutes."""

    slot = dt.timedelta(minutes=15)
    length = dt.timedelta(hours=1)
    slide = dt.timedelta(minutes=15)
    keys = ("path",)
    k = 5
    partial_schema = "slot timestamp_ntz, path string, hits bigint, server_errors bigint, slot_month date"
    result_schema = "window_start timestamp_ntz, rank int, path string, hits bigint"

    def on_time(self, valid: DataFrame) -> DataFrame:
        return valid.filter(F.col("target").isNotNull()).withColumn("path", url_path(F.col("target")))

    def emit(self, rows: DataFrame) -> DataFrame:
        per_path = rows.groupBy("window_start", "path").agg(F.sum("hits").cast("bigint").alias("hits"))
        ranked = top_k_per_group(per_path, ["window_start"], [F.col("hits").desc(), F.col("path")], self.k)
        return ranked.select("window_start", "rank", "path", "hits")

    def result(self) -> DataFrame:
        return self.results(self.result_schema)


class SessionsJob(LogStreamJob):
    """Visits per client, each emitted once after `gap` without a new line in event time.

    Lines delayed by more than `lateness` are dropped. A session ending at E is final
    once progress T satisfies T - lateness > E + gap: any later on-time line has
    event_time >= T - lateness. Open sessions are carried between batches as one
    summary row each (with their set of distinct paths), so a batch touches only its
    own lines and the open sessions."""

    gap = dt.timedelta(minutes=30)
    lateness = dt.timedelta(hours=1)
    open_schema = (
        "client_ip string, session_start timestamp_ntz, session_end timestamp_ntz, hits bigint, pages bigint, "
        "paths array<string>, user_name string"
    )
    result_schema = (
        "client_ip string, session_start timestamp_ntz, session_end timestamp_ntz, hits bigint, pages bigint, "
        "distinct_paths bigint, user_name string"
    )

    def __init__(self, spark: SparkSession, root: str, **kw):
        super().__init__(spark, root, **kw)
        self.open = VersionedTable(spark, f"{self.root}/open")

    def _merge(self, pieces: DataFrame) -> DataFrame:
        """Merge session pieces (intervals) of each client that are within the gap."""
        w = Window.partitionBy("client_ip").orderBy("session_start", "session_end")
        reach = F.max("session_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
        gap_us = _us(self.gap)
        starts = pieces.withColumn(
            "_new", reach.isNull() | (F.timestamp_diff("MICROSECOND", reach, F.col("session_start")) > gap_us)
        )
        starts = starts.withColumn(
            "_sid", F.max(F.when(F.col("_new"), F.col("session_start"))).over(w.rowsBetween(Window.unboundedPreceding, 0))
        )
        return starts.groupBy("client_ip", "_sid").agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("hits").cast("bigint").alias("hits"),
            F.sum("pages").cast("bigint").alias("pages"),
            F.array_distinct(F.flatten(F.collect_list("paths"))).alias("paths"),
            F.min("user_name").alias("user_name"),
        ).drop("_sid")

    def process(self, parsed: DataFrame, batch_id: int) -> None:
        # Sessions and progress read the lines several times: they are parsed once, into the few columns used here.
        parsed = parsed.select("valid", "received_at", "client_ip", "event_time", "target", "user_name").persist()
        delay = F.timestamp_diff("MICROSECOND", F.col("event_time"), F.col("received_at"))
        rows = parsed.filter(F.col("valid") & (delay <= _us(self.lateness)))
        pieces = sessionize(rows, "client_ip", "event_time", int(self.gap.total_seconds()))
        path = url_path(F.col("target"))
        summaries = pieces.groupBy("client_ip", "session_start").agg(
            F.max("event_time").alias("session_end"),
            F.count(F.lit(1)).alias("hits"),
            F.count_if(is_page(path)).alias("pages"),
            F.collect_set(path).alias("paths"),
            F.min("user_name").alias("user_name"),
        )
        previous = self.open.previous(batch_id, self.open_schema)
        merged = self._merge(previous.select(*summaries.columns).unionByName(summaries)).persist()
        max_received = parsed.agg(F.max("received_at")).first()[0]
        prev_progress = self.out.read("progress", "max_received timestamp_ntz", before=batch_id).agg(
            F.max("max_received")
        ).first()[0]
        seen = [t for t in (prev_progress, max_received) if t is not None]
        cur = max(seen) if seen else None
        self.out.write("progress", self.spark.createDataFrame([(cur,)], "max_received timestamp_ntz"), batch_id)
        if cur is None:
            closed = F.lit(False)
        else:
            closed = F.col("session_end") < ntz(cur - self.lateness - self.gap)
        self.out.write("emitted", self._shape(merged.filter(closed)), batch_id)
        self.open.write(merged.filter(~closed), batch_id)
        merged.unpersist()
        parsed.unpersist()

    def _shape(self, sessions: DataFrame) -> DataFrame:
        return sessions.select(
            "client_ip", "session_start", "session_end", "hits", "pages", F.size("paths").cast("bigint").alias("distinct_paths"),
            "user_name",
        )

    def finish(self) -> None:
        last = self.open.latest_before(1 << 62)
        if last is None:
            return
        self.out.write("open_at_end", self._shape(self.open.read_version(last)), last)

    def result(self) -> DataFrame:
        return self.results(self.result_schema)


class UserActivityJob(LogStreamJob):
    """Per-user activity table upserted every batch: hits, first and last event time, and
    the client address of the latest line (ties by the larger (file_name, byte_offset)).
    A line counts once, however late a copy of it arrives."""

    schema = "user_name string, hits bigint, first_seen timestamp_ntz, last_seen timestamp_ntz, last_client_ip string, _last struct<t:timestamp_ntz,f:string,o:bigint>"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, forget_after=None)
        self.table_versions = VersionedTable(spark, f"{self.root}/users")

    @staticmethod
    def _agg(df: DataFrame, hits: str) -> DataFrame:
        return df.groupBy("user_name").agg(
            F.sum(hits).cast("bigint").alias("hits"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.max_by("last_client_ip", "_last").alias("last_client_ip"),
            F.max("_last").alias("_last"),
        )

    def process(self, parsed: DataFrame, batch_id: int) -> None:
        rows = parsed.filter(F.col("valid") & F.col("user_name").isNotNull()).select(
            "user_name",
            F.lit(1).alias("n"),
            F.col("event_time").alias("first_seen"),
            F.col("event_time").alias("last_seen"),
            F.col("client_ip").alias("last_client_ip"),
            F.struct(F.col("event_time").alias("t"), F.col("file_name").alias("f"), F.col("byte_offset").alias("o")).alias("_last"),
        )
        changes = self._agg(rows, "n")
        previous = self.table_versions.previous(batch_id, self.schema)
        touched = previous.join(changes.select("user_name"), "user_name", "left_semi")
        untouched = previous.join(changes.select("user_name"), "user_name", "left_anti")
        updated = self._agg(touched.unionByName(changes), "hits")
        self.table_versions.write(untouched.unionByName(updated), batch_id)

    def result(self) -> DataFrame:
        current = self.table_versions.current()
        if current is None:
            return self.spark.createDataFrame([], self.schema).drop("_last")
        return current.drop("_last")


# Job functions of (spark, tables_dir): the log table in `tables_dir` read as a stream
# and run to the end of the available input.


def run_bounded(job: LogStreamJob, spark: SparkSession, tables_dir: str) -> None:
    job.run(stream_table(spark, tables_dir, "access_log")).awaitTermination()
    job.finish()


def access_log_stream_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from batchcraft.session import output_dir

    job = IngestJob(spark, output_dir(spark, "access_log_stream"))
    run_bounded(job, spark, tables_dir)
    return job.table()


def _window_job(cls, spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    from batchcraft.session import output_dir

    job = cls(spark, output_dir(spark, name))
    run_bounded(job, spark, tables_dir)
    return job.result()


def hits_per_minute_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _window_job(HitsPerMinuteJob, spark, tables_dir, "hits_per_minute")


def error_alerts_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _window_job(ErrorAlertsJob, spark, tables_dir, "error_alerts")


def top_paths_sliding_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _window_job(TopPathsSlidingJob, spark, tables_dir, "top_paths_sliding")


def sessions_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _window_job(SessionsJob, spark, tables_dir, "sessions_stream")


def user_activity_stream_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _window_job(UserActivityJob, spark, tables_dir, "user_activity")
