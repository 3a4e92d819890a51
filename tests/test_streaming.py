"""Streaming jobs: fed in several files with a stop and restart, compared with batch results."""

import datetime as dt
import os
import shutil

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from batchcraft.plans import access_log as A
from batchcraft.sources.tables import read_table
from batchcraft.streaming import access_log as S
from batchcraft.streaming import feeds as FD


def split_by_arrival(src: str, dst: str, name: str, parts: int, order: str | None) -> list[str]:
    """Cut a table into `parts` files in arrival order (or as stored when order is None)."""
    t = pq.read_table(src)
    if order:
        t = t.take(pc.sort_indices(t, sort_keys=[(order, "ascending")]))
    os.makedirs(dst, exist_ok=True)
    n = t.num_rows
    paths = []
    for i in range(parts):
        piece = t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(dst, f"{name}-{i:03d}.parquet")
        pq.write_table(piece, path)
        paths.append(path)
    return paths


def land(files, landing, first_index):
    """Copy files into the landing folder with increasing modification times, which is
    the order in which a file stream picks them up."""
    for i, f in enumerate(files, start=first_index):
        target = shutil.copy(f, landing)
        os.utime(target, (1_700_000_000 + 10 * i, 1_700_000_000 + 10 * i))


def feed_in_two_runs(job, make_stream, files, landing):
    """Land the first half of the files, run to the end, stop; land the rest and resume."""
    half = len(files) // 2
    land(files[:half], landing, 0)
    job.run(make_stream()).awaitTermination()
    land(files[half:], landing, half)
    job.run(make_stream()).awaitTermination()


@pytest.fixture(scope="module")
def log_files(odd, tmp_path_factory):
    return split_by_arrival(f"{odd}/access_log.parquet", str(tmp_path_factory.mktemp("log_parts")), "access_log", 4,
                            "received_at")


def run_log_job(spark, cls, log_files, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    job = cls(spark, str(tmp_path / "job"))
    feed_in_two_runs(job, lambda: S.read_log_stream(spark, landing, files_per_batch=1), log_files, landing)
    job.finish()
    return job


@pytest.fixture(scope="module")
def batch_requests(spark, odd):
    return A.requests(read_table(spark, odd, "access_log")).cache()


def same(a, b):
    extra, missing = a.exceptAll(b), b.exceptAll(a)
    if extra.count() or missing.count():
        extra.show(3, truncate=80, vertical=True)
        missing.show(3, truncate=80, vertical=True)
        return False
    return True


def on_time(reqs, minutes):
    delay = F.timestamp_diff("SECOND", F.col("event_time"), F.col("received_at"))
    return reqs.filter(delay <= minutes * 60)


def test_stream_ingest_equals_batch(spark, log_files, tmp_path, batch_requests):
    job = run_log_job(spark, S.IngestJob, log_files, tmp_path)
    assert same(job.table(), batch_requests)


def test_hits_per_minute(spark, log_files, tmp_path, batch_requests):
    job = run_log_job(spark, S.HitsPerMinuteJob, log_files, tmp_path)
    want = on_time(batch_requests, 10).groupBy(F.date_trunc("minute", "event_time").cast("timestamp_ntz").alias("window_start")).agg(
        F.count(F.lit(1)).alias("hits"), F.count_if(F.col("status").between(500, 599)).alias("server_errors")
    )
    got = job.result()
    assert got.count() == got.select("window_start").distinct().count()
    assert same(got, want)
    late = batch_requests.count() - on_time(batch_requests, 10).count()
    assert job.late_lines() == late


def test_sessions_stream(spark, log_files, tmp_path, batch_requests):
    job = run_log_job(spark, S.SessionsJob, log_files, tmp_path)
    want = A.sessionize_visits(on_time(batch_requests, 60))
    assert same(job.result(), want)


@pytest.mark.parametrize("cls", [S.SessionsJob, S.TopPathsSlidingJob])
def test_a_micro_batch_is_parsed_once(spark, odd, tmp_path, cls):
    parsed_lines = spark.sparkContext.accumulator(0)

    def count(valid):
        parsed_lines.add(1)
        return valid

    lines = A.distinct_lines(read_table(spark, odd, "access_log"))
    counted = F.udf(count, "boolean").asNondeterministic()
    cls(spark, str(tmp_path / "job")).process(S.parse_new(lines).withColumn("valid", counted("valid")), 0)
    assert parsed_lines.value == lines.count()


@pytest.mark.parametrize("cls", [S.HitsPerMinuteJob, S.SessionsJob])
def test_nothing_is_emitted_twice_when_the_stream_goes_on_after_its_end(spark, log_files, tmp_path, batch_requests, cls):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    job = cls(spark, str(tmp_path / "job"))
    emitted = []
    for half in (0, 2):
        land(log_files[half:half + 2], landing, half)
        job.run(S.read_log_stream(spark, landing, files_per_batch=1)).awaitTermination()
        job.finish()
        emitted.append(job.out.read("emitted", cls.result_schema).drop("batch").collect())
    assert set(emitted[0]) < set(emitted[1]) and len(emitted[1]) == len(set(emitted[1]))
    if cls is S.SessionsJob:
        assert same(job.result(), A.sessionize_visits(on_time(batch_requests, 60)))
    else:
        assert job.result().agg(F.sum("hits")).first()[0] == on_time(batch_requests, 10).count()
        assert job.result().count() == job.result().select("window_start").distinct().count()


def test_user_activity(spark, log_files, tmp_path, batch_requests):
    job = run_log_job(spark, S.UserActivityJob, log_files, tmp_path)
    users = batch_requests.filter(F.col("user_name").isNotNull())
    want = users.groupBy("user_name").agg(
        F.count(F.lit(1)).alias("hits"), F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"),
        F.max_by("client_ip", F.struct("event_time", "file_name", "byte_offset")).alias("last_client_ip"),
    )
    assert same(job.result(), want)


def test_user_activity_counts_a_line_once_though_its_copy_is_late(spark, tmp_path):
    # A made-up line that is received again three days later.
    line = '10.0.0.1 - ann [01/Feb/2023:10:00:00 +0000] "GET /x HTTP/1.1" 200 5 "-" "-" 12'
    job = S.UserActivityJob(spark, str(tmp_path / "job"))
    for batch_id, day in enumerate([1, 4]):
        job.handle(spark.createDataFrame([("f", 0, dt.datetime(2023, 2, day), line)], S.SCHEMAS["access_log"]), batch_id)
    assert [r["hits"] for r in job.result().collect()] == [1]


def test_account_feed_out_of_order(spark, odd, tmp_path):
    from batchcraft.plans.accounts import merge_changes

    # Feed the changes in reverse commit order, with a copy landing twice.
    files = split_by_arrival(f"{odd}/account_updates.parquet", str(tmp_path / "parts"), "account_updates", 4, None)
    t = pq.read_table(f"{odd}/account_updates.parquet")
    rev = t.take(pa.array(list(range(t.num_rows - 1, -1, -1))))
    pq.write_table(rev.slice(0, t.num_rows // 2), files[0])
    pq.write_table(rev.slice(t.num_rows // 2), files[1])
    pq.write_table(rev.slice(0, 5), files[2])
    pq.write_table(rev.slice(5, 5), files[3])
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    job = FD.AccountFeedJob(spark, str(tmp_path / "job"), read_table(spark, odd, "accounts"))
    feed_in_two_runs(job, lambda: FD.read_feed(spark, landing, "account_updates"), files, landing)
    want = merge_changes(read_table(spark, odd, "accounts"), read_table(spark, odd, "account_updates"))
    assert same(job.current(), want.select(*job.current().columns))


def test_replayed_batches_change_nothing(spark, log_files, tmp_path, batch_requests):
    job = run_log_job(spark, S.IngestJob, log_files, tmp_path)
    # A failed attempt is retried with the same batch id and the same input files.
    for batch_id, path in enumerate(log_files[:2]):
        job.handle(spark.read.schema(S.SCHEMAS["access_log"]).parquet(path), batch_id)
    assert same(job.table(), batch_requests)


@pytest.mark.parametrize("table, job", [("crawl_fetches", FD.crawl_fetch_stream_update_job), ("access_log", S.access_log_stream_ingest_job)])
def test_table_of_several_files(spark, odd, tmp_path, table, job):
    split_by_arrival(f"{odd}/{table}.parquet", str(tmp_path / f"{table}.parquet"), "part", 3, None)
    got = job(spark, str(tmp_path))
    assert got.count() > 0 and same(got, job(spark, odd))
