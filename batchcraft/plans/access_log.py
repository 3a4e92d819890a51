"""Web server log jobs: ingest, traffic reports, visits and site search.

`requests()` turns raw log lines into typed request rows: lines are parsed and
validated in the JVM, then redelivered copies of a (file_name, byte_offset) position
collapse into one row whose received_at is the earliest delivery. Reports aggregate
those rows; aggregation runs partially before each shuffle, so hot clients and paths
cost one partial row per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchcraft.functions.cleaning import country_or_unknown
from batchcraft.functions.access_log import is_crawler_agent, url_path, with_parsed
from batchcraft.functions.text import normalize_text, tokenize
from batchcraft.functions.timestamps import hour_of
from batchcraft.operators.ranking import top_k
from batchcraft.operators.sessions import sessionize
from batchcraft.operators.sketches import heavy_hitters
from batchcraft.session import output_dir
from batchcraft.sources.storage import exists
from batchcraft.sources.tables import distinct_posts, read_table

REQUEST_COLUMNS = [
    "file_name", "byte_offset", "client_ip", "ident", "user_name", "event_time", "method", "target",
    "protocol", "status", "bytes", "referer", "agent", "duration_us", "received_at", "event_date",
]
_PARSED = ["client_ip", "ident", "user_name", "event_time", "method", "target", "protocol", "status", "bytes",
           "referer", "agent", "duration_us"]

# The site's own host: referrals from it are internal navigation.
SITE_HOST = "www.askloft.example"


def distinct_lines(raw: DataFrame) -> DataFrame:
    """One row per (file_name, byte_offset): the earliest delivery's line and received_at
    (ties by the smaller line, so the choice does not depend on input order).

    Almost every position is delivered once, so a partial aggregation before the
    shuffle would sort whole lines without reducing them; a window over the shuffled
    positions keeps the first delivery instead, sorting once, after the shuffle."""
    w = Window.partitionBy("file_name", "byte_offset").orderBy("received_at", "line")
    return (
        raw.withColumn("_n", F.row_number().over(w))
        .filter(F.col("_n") == 1)
        .select("file_name", "byte_offset", "received_at", "line")
    )


def parsed_lines(raw: DataFrame) -> DataFrame:
    """Distinct lines with a `p` struct of parsed fields (p.valid tells whether the line is valid)."""
    return with_parsed(distinct_lines(raw))


def requests(raw: DataFrame) -> DataFrame:
    """Valid request rows, one per (file_name, byte_offset), received_at the earliest delivery."""
    return (
        parsed_lines(raw)
        .filter(F.col("p.valid"))
        .select("file_name", "byte_offset", "received_at", *[F.col(f"p.{c}").alias(c) for c in _PARSED])
        .withColumn("event_date", F.to_date("event_time"))
        .select(*REQUEST_COLUMNS)
    )


def quarantine(raw: DataFrame) -> DataFrame:
    """Invalid lines, once per (file_name, byte_offset)."""
    return parsed_lines(raw).filter(~F.col("p.valid")).select("file_name", "byte_offset", "line")


def load_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests(read_table(spark, tables_dir, "access_log"))


def write_requests(reqs: DataFrame, path: str) -> None:
    """Write request rows partitioned by event_date. Dynamic partition overwrite
    replaces exactly the days being written, so a rerun never duplicates a day."""
    (
        reqs.hint("rebalance", "event_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date")
        .parquet(path)
    )


def access_log_ingest(spark: SparkSession, raw: DataFrame, out: str) -> DataFrame:
    """Parse, validate, de-duplicate and write requests under `out`/requests, with invalid
    lines under `out`/quarantine. Returns the written request table."""
    write_requests(requests(raw), f"{out}/requests")
    quarantine(raw).write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/requests").select(*REQUEST_COLUMNS)


def access_log_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return access_log_ingest(spark, read_table(spark, tables_dir, "access_log"), output_dir(spark, "access_log_ingest"))


# Reports over request rows.


def _bytes_sum() -> Column:
    return F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint")


def _server_error() -> Column:
    return F.col("status").between(500, 599)


def status_counts_daily(reqs: DataFrame) -> DataFrame:
    return reqs.groupBy("event_date", "status").agg(F.count(F.lit(1)).alias("hits"), _bytes_sum().alias("bytes"))


def top_paths(reqs: DataFrame, k: int = 20) -> DataFrame:
    paths = (
        reqs.filter(F.col("target").isNotNull())
        .groupBy(url_path(F.col("target")).alias("path"))
        .agg(F.count(F.lit(1)).alias("hits"))
    )
    return top_k(paths, [F.col("hits").desc(), F.col("path")], k).select("rank", "path", "hits")


def hourly_traffic(reqs: DataFrame) -> DataFrame:
    return reqs.groupBy(hour_of(F.col("event_time")).alias("hour")).agg(
        F.count(F.lit(1)).alias("hits"),
        _bytes_sum().alias("bytes"),
        F.count_distinct("client_ip").alias("clients"),
        F.count_if(_server_error()).alias("server_errors"),
    )


def unique_visitors_daily(reqs: DataFrame) -> DataFrame:
    return reqs.groupBy("event_date").agg(
        F.count_distinct("client_ip").alias("visitors"), F.count_distinct("user_name").alias("users")
    )


def daily_visitor_sketches(reqs: DataFrame, lg_k: int = 14) -> DataFrame:
    """(event_date, sketch): mergeable HyperLogLog state of the day's client addresses.
    With lg_k = 14 the standard error is under 1%; sketches of days merge with
    `hll_union_agg` into exact-as-stated estimates for any longer period."""
    return reqs.groupBy("event_date").agg(F.hll_sketch_agg("client_ip", lg_k).alias("sketch"))


def unique_visitors_approx(reqs: DataFrame) -> DataFrame:
    return daily_visitor_sketches(reqs).select(
        "event_date", F.hll_sketch_estimate("sketch").cast("double").alias("visitors_est")
    )


def monthly_visitors_approx(daily: DataFrame) -> DataFrame:
    """Merge daily sketches into month estimates without rereading the requests."""
    return daily.groupBy(F.trunc("event_date", "month").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("visitors_est")
    )


def is_page(path: Column) -> Column:
    return path.isNotNull() & ~path.startswith("/static/") & (path != "/favicon.ico")


def request_sessions(reqs: DataFrame, gap_seconds: int = 1800, carry=(), until: str | None = None) -> DataFrame:
    """Request rows with `session_start`: a client's visit ends after a pause longer than the gap.

    Rows may also sum up a client's requests from event_time to the column `until` (see `sessionize`).
    """
    return sessionize(
        reqs, "client_ip", "event_time", gap_seconds, order=["file_name", "byte_offset"], carry=list(carry), until=until
    )


def summarize_sessions(rows: DataFrame) -> DataFrame:
    path = url_path(F.col("target"))
    return rows.groupBy("client_ip", "session_start").agg(
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("hits"),
        F.count_if(is_page(path)).alias("pages"),
        F.count_distinct(path).alias("distinct_paths"),
        F.min("user_name").alias("user_name"),
    )


def sessionize_visits(reqs: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    rows = request_sessions(reqs.select("client_ip", "event_time", "file_name", "byte_offset", "target", "user_name"),
                            gap_seconds)
    return summarize_sessions(rows).select(
        "client_ip", "session_start", "session_end", "hits", "pages", "distinct_paths", "user_name"
    )


def referer_host(referer: Column) -> Column:
    """Lower-cased host of an absolute http(s) referer, without user info or port; null otherwise."""
    authority = F.regexp_extract(referer, r"^(?i)https?://([^/?#]*)", 1)
    host = F.regexp_replace(F.regexp_replace(authority, r"^.*@", ""), r":[0-9]*$", "")
    return F.when(referer.rlike(r"^(?i)https?://") & (host != ""), F.lower(host))


def referrer_hosts(reqs: DataFrame, site_host: str = SITE_HOST) -> DataFrame:
    rows = reqs.select(referer_host(F.col("referer")).alias("host"), "client_ip", "event_time")
    return (
        rows.filter(F.col("host").isNotNull() & (F.col("host") != site_host))
        .groupBy("host")
        .agg(
            F.count(F.lit(1)).alias("hits"),
            F.count_distinct("client_ip").alias("clients"),
            F.min("event_time").alias("first_seen"),
        )
    )


def error_spikes_hourly(reqs: DataFrame, min_hits: int = 20, min_share: float = 0.1) -> DataFrame:
    hourly = reqs.groupBy(hour_of(F.col("event_time")).alias("hour")).agg(
        F.count(F.lit(1)).alias("hits"), F.count_if(_server_error()).alias("server_errors")
    )
    share = F.col("server_errors") / F.col("hits")
    return hourly.filter((F.col("hits") >= min_hits) & (share >= min_share)).withColumn("error_share", share)


def crawler_share_daily(reqs: DataFrame) -> DataFrame:
    crawler = is_crawler_agent(F.col("agent"))
    return (
        reqs.groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("hits"),
            F.count_if(crawler).alias("crawler_hits"),
            F.count_distinct(F.when(crawler, F.col("client_ip"))).alias("crawler_clients"),
        )
        .select(
            "event_date", "hits", "crawler_hits", (F.col("crawler_hits") / F.col("hits")).alias("crawler_share"),
            "crawler_clients",
        )
    )


def top_clients_by_bytes(reqs: DataFrame, k: int = 100) -> DataFrame:
    per_client = reqs.groupBy("client_ip").agg(_bytes_sum().alias("bytes"), F.count(F.lit(1)).alias("hits"))
    return top_k(per_client, [F.col("bytes").desc(), F.col("client_ip")], k).select("rank", "client_ip", "bytes", "hits")


def response_size_quantiles_approx(reqs: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per status, approximate quantiles with rank error at most n/accuracy."""
    q = F.percentile_approx("bytes", [0.5, 0.9, 0.99], accuracy)
    return (
        reqs.filter(F.col("bytes").isNotNull())
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("status", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def heavy_hitter_paths_approx(reqs: DataFrame, min_share: float = 0.005, never_below: float = 0.004) -> DataFrame:
    paths = reqs.filter(F.col("target").isNotNull()).select(url_path(F.col("target")).alias("path"))
    return heavy_hitters(paths, "path", min_share, never_below).select(
        F.col("item").alias("path"), F.col("est_hits").cast("bigint")
    )


# Joins with the forum and the account snapshot.

QUESTION_PATH = r"^/questions/([0-9]+)(?:/[^/]*)?$"


def question_view_rows(reqs: DataFrame) -> DataFrame:
    """Views of question pages: GET, status 200, path /questions/ID or /questions/ID/SLUG."""
    path = url_path(F.col("target"))
    return reqs.filter(
        (F.col("method") == "GET") & (F.col("status") == 200) & path.rlike(QUESTION_PATH)
    ).withColumn("post_id", F.regexp_extract(path, QUESTION_PATH, 1).try_cast("bigint"))


def question_views(reqs: DataFrame, posts: DataFrame) -> DataFrame:
    views = (
        question_view_rows(reqs)
        .groupBy("post_id")
        .agg(
            F.count(F.lit(1)).alias("views"),
            F.count_distinct("client_ip").alias("viewers"),
            F.count_if(is_crawler_agent(F.col("agent"))).alias("crawler_views"),
        )
    )
    questions = posts.filter(F.col("post_type") == "question").select("post_id", F.trim("title").alias("title"), "tags")
    return views.join(questions, "post_id").select("post_id", "title", "tags", "views", "viewers", "crawler_views")


def logged_in_activity_by_country(reqs: DataFrame, accounts: DataFrame) -> DataFrame:
    # Pre-aggregate to one row per (user, month) before the join with the accounts.
    per_user = (
        reqs.filter(F.col("user_name").isNotNull())
        .groupBy("user_name", F.trunc(F.to_date("event_time"), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("hits"))
    )
    acc = accounts.select("user_name", "country").withColumn("_matched", F.lit(True))
    joined = per_user.join(acc, "user_name", "left")
    country = F.when(F.col("_matched").isNull(), F.lit("UNMATCHED")).otherwise(country_or_unknown(F.col("country")))
    return (
        joined.groupBy(country.alias("country"), "month")
        .agg(F.sum("hits").cast("bigint").alias("hits"), F.count_distinct("user_name").alias("users"))
    )


# Site search.


def search_query(target: Column) -> Column:
    """Decoded value of the first `q` parameter of a /search target; null when absent or
    when it does not decode ('+' is a space; percent escapes are UTF-8)."""
    query = F.regexp_extract(target, r"^[^?]*\?([^#]*)", 1)
    params = F.split(query, "&")
    q_raw = F.try_element_at(F.filter(params, lambda p: (p == "q") | p.startswith("q=")), F.lit(1))
    value = F.regexp_replace(q_raw, r"^q=?", "")
    decoded = F.try_url_decode(value)
    # Percent escapes that are not valid UTF-8 decode to U+FFFD: treat them as undecodable.
    bad = decoded.contains("�") & ~F.upper(value).contains("%EF%BF%BD") & ~value.contains("�")
    return F.when(q_raw.isNotNull() & ~bad, decoded)


def search_terms(reqs: DataFrame) -> DataFrame:
    rows = reqs.filter(url_path(F.col("target")) == "/search").select(search_query(F.col("target")).alias("q"))
    terms = rows.filter(F.col("q").isNotNull()).select(tokenize(normalize_text(F.col("q"))).alias("t"))
    # One row per (search, distinct term) with the term's count in that search.
    per_row = terms.select(F.explode(F.array_distinct("t")).alias("term"), "t").select(
        "term", F.size(F.filter("t", lambda x: x == F.col("term"))).alias("k")
    )
    return per_row.groupBy("term").agg(F.count(F.lit(1)).alias("searches"), F.sum("k").cast("bigint").alias("occurrences"))


def late_arrival_report(reqs: DataFrame) -> DataFrame:
    delay = F.timestamp_diff("MICROSECOND", F.col("event_time"), F.col("received_at")) / 1e6
    band = (
        F.when(delay < 60, "under_1m").when(delay < 3600, "1m_to_1h").when(delay < 86400, "1h_to_1d").otherwise("over_1d")
    )
    return (
        reqs.select("event_date", delay.alias("delay"), band.alias("band"))
        .groupBy("event_date", "band")
        .agg(F.count(F.lit(1)).alias("lines"), F.max("delay").cast("double").alias("max_delay_s"))
    )


def log_file_gaps(raw: DataFrame, bucket_bytes: int = 1 << 26) -> DataFrame:
    """Per file: lines, first offset, end of the last line, gaps and overlaps between
    consecutive lines. Consecutive pairs are found per (file, offset bucket) and the
    buckets are chained through one summary row each, so a very large file is still
    checked by many tasks."""
    lines = distinct_lines(raw).select(
        "file_name", "byte_offset", (F.col("byte_offset") + F.octet_length("line") + 1).alias("end"),
        F.floor(F.col("byte_offset") / bucket_bytes).alias("bucket"),
    )
    w = Window.partitionBy("file_name", "bucket").orderBy("byte_offset")
    prev_end = F.lag("end").over(w)
    inner = lines.withColumn("prev_end", prev_end).groupBy("file_name", "bucket").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("byte_offset").alias("first_offset"),
        F.max_by("end", "byte_offset").alias("last_end"),
        F.count_if(F.col("byte_offset") > F.col("prev_end")).alias("gaps"),
        F.count_if(F.col("byte_offset") < F.col("prev_end")).alias("overlaps"),
    )
    wf = Window.partitionBy("file_name").orderBy("bucket")
    prev_bucket_end = F.lag("last_end").over(wf)
    chained = inner.select(
        "*",
        F.when(F.col("first_offset") > prev_bucket_end, 1).otherwise(0).alias("g2"),
        F.when(F.col("first_offset") < prev_bucket_end, 1).otherwise(0).alias("o2"),
    )
    return chained.groupBy("file_name").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.min("first_offset").alias("first_offset"),
        F.max_by("last_end", "bucket").alias("end_offset"),
        (F.sum("gaps") + F.sum("g2")).cast("bigint").alias("gaps"),
        (F.sum("overlaps") + F.sum("o2")).cast("bigint").alias("overlaps"),
    )


def page_kind(path: Column) -> Column:
    return (
        F.when(path.isNull(), "other")
        .when(path == "/", "home")
        .when(path.startswith("/questions/tagged/"), "tagged")
        .when(path.startswith("/questions"), "question")
        .when(path.startswith("/users/login"), "login")
        .when(path.startswith("/users/"), "user")
        .when(path.startswith("/search"), "search")
        .when(path.startswith("/static/") | (path == "/favicon.ico"), "asset")
        .when(path.startswith("/api/"), "api")
        .otherwise("other")
    )


def page_transitions(reqs: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    rows = reqs.select(
        "client_ip", "event_time", "file_name", "byte_offset", page_kind(url_path(F.col("target"))).alias("kind")
    )
    rows = request_sessions(rows, gap_seconds, carry=["kind"])
    return (
        rows.filter(F.col("prev_kind").isNotNull())
        .groupBy(F.col("prev_kind").alias("from_kind"), F.col("kind").alias("to_kind"))
        .agg(F.count(F.lit(1)).alias("moves"))
    )


def client_behavior_outliers(reqs: DataFrame, min_hits: int = 20) -> DataFrame:
    """Score each client address for unusual request behaviour.

    Features per client: request count, requests per active hour, share of error
    responses, share of page (non-asset) requests, distinct paths per request, share
    of requests without a referer, and whether the agent declares a crawler. Each
    feature is scaled as a robust z-score (distance from the median in units of the
    median absolute deviation, both approximate); the score is the mean absolute
    z-score over the numeric features. Clients with fewer than `min_hits` requests
    are scored too, but flagged as low-volume.
    """
    path = url_path(F.col("target"))
    feats = reqs.groupBy("client_ip").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct(hour_of(F.col("event_time"))).alias("active_hours"),
        F.avg(F.col("status").between(400, 599).cast("double")).alias("error_share"),
        F.avg(is_page(path).cast("double")).alias("page_share"),
        F.count_distinct(path).alias("paths"),
        F.avg(F.col("referer").isNull().cast("double")).alias("no_referer_share"),
        F.max(is_crawler_agent(F.col("agent")).cast("int")).alias("declared_crawler"),
    )
    # One row per client, read three times (medians, spreads, scores): kept once.
    feats = feats.withColumn("hits_per_hour", F.col("hits") / F.col("active_hours")).withColumn(
        "path_diversity", F.col("paths") / F.col("hits")
    ).persist()
    numeric = ["hits_per_hour", "error_share", "page_share", "path_diversity", "no_referer_share"]
    medians = feats.agg(*[F.percentile_approx(c, 0.5, 1000).alias(c) for c in numeric]).first()
    dev = feats.select(*[F.abs(F.col(c) - F.lit(medians[c])).alias(c) for c in numeric])
    spread = dev.agg(
        *[F.percentile_approx(c, 0.5, 1000).alias(c) for c in numeric],
        *[F.avg(c).alias(f"mean_{c}") for c in numeric],
    ).first()

    def scale(c: str) -> float:
        # 1.4826 * MAD estimates the standard deviation; when more than half of the
        # clients share one value the MAD is 0 and the mean absolute deviation is used.
        mad = float(spread[c] or 0.0) * 1.4826
        mean_dev = float(spread[f"mean_{c}"] or 0.0) * 1.2533
        return mad if mad > 0 else (mean_dev if mean_dev > 0 else 1.0)

    z = [(F.abs(F.col(c) - F.lit(medians[c])) / F.lit(scale(c))).alias(f"z_{c}") for c in numeric]
    scored = feats.select("*", *z)
    score = sum(F.col(f"z_{c}") for c in numeric) / len(numeric)
    return scored.select(
        "client_ip", "hits", "hits_per_hour", "error_share", "page_share", "path_diversity", "no_referer_share",
        F.col("declared_crawler").cast("boolean").alias("declared_crawler"),
        score.alias("score"),
        (F.col("hits") < min_hits).alias("low_volume"),
    )


class RequestTable:
    """The request table fed by daily runs: rows partitioned by event_date under
    `root`/requests and invalid lines under `root`/quarantine/received_date=<day>.

    A run adds the valid lines of its received days whose (file_name, byte_offset) the
    table lacks and rewrites the quarantine of those days, without lines that another day's
    quarantine holds, so repeating a run adds
    nothing and rewrites the same quarantine: reruns after a failure are safe."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.path = f"{self.root}/requests"

    def add_received(self, raw: DataFrame, first_day, last_day) -> list:
        """Add the lines received from `first_day` to `last_day` (inclusive); returns the
        event dates of the valid lines received in that range."""
        day = F.to_date("received_at")
        lines = parsed_lines(raw.filter((day >= F.lit(first_day)) & (day <= F.lit(last_day))))
        valid = lines.filter(F.col("p.valid")).select(
            "file_name", "byte_offset", "received_at", *[F.col(f"p.{c}").alias(c) for c in _PARSED]
        ).withColumn("event_date", F.to_date("event_time")).select(*REQUEST_COLUMNS).persist()
        invalid = lines.filter(~F.col("p.valid")).select(
            "file_name", "byte_offset", "line", F.to_date("received_at").alias("received_date")
        )
        if exists(self.spark, f"{self.root}/quarantine"):
            earlier = self.spark.read.schema(invalid.schema).parquet(f"{self.root}/quarantine")
            earlier = earlier.filter(~F.col("received_date").between(F.lit(first_day), F.lit(last_day)))
            invalid = invalid.join(earlier.select("file_name", "byte_offset"), ["file_name", "byte_offset"], "left_anti")
        (
            invalid.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("received_date")
            .parquet(f"{self.root}/quarantine")
        )
        new = valid
        if exists(self.spark, self.path):
            existing = self.spark.read.schema(valid.schema).parquet(self.path)
            files = valid.select("file_name").distinct()
            known = existing.select("file_name", "byte_offset").join(files, "file_name", "left_semi")
            new = valid.join(known, ["file_name", "byte_offset"], "left_anti")
        new.hint("rebalance", "event_date").write.mode("append").partitionBy("event_date").parquet(self.path)
        dates = [r[0] for r in valid.select("event_date").distinct().collect()]
        valid.unpersist()
        return dates

    def status_counts(self, dates: list) -> DataFrame:
        table = self.spark.read.parquet(self.path)
        return status_counts_daily(table.filter(F.col("event_date").isin(dates)))


def daily_log_batch(spark: SparkSession, raw: DataFrame, root: str, run_date) -> DataFrame:
    """The scheduled daily run for `run_date`: add that day's received lines to the
    request table under `root` and return (event_date, status, hits, bytes) over the
    whole table for every event date of a valid line received that day."""
    table = RequestTable(spark, root)
    dates = table.add_received(raw, run_date, run_date)
    return table.status_counts(dates)


# Job functions of (spark, tables_dir).


def status_counts_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status_counts_daily(load_requests(spark, tables_dir))


def top_paths_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_paths(load_requests(spark, tables_dir))


def hourly_traffic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_traffic(load_requests(spark, tables_dir))


def unique_visitors_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unique_visitors_daily(load_requests(spark, tables_dir))


def unique_visitors_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unique_visitors_approx(load_requests(spark, tables_dir))


def sessionize_visits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessionize_visits(load_requests(spark, tables_dir))


def referrer_hosts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return referrer_hosts(load_requests(spark, tables_dir))


def error_spikes_hourly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return error_spikes_hourly(load_requests(spark, tables_dir))


def crawler_share_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crawler_share_daily(load_requests(spark, tables_dir))


def top_clients_by_bytes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_clients_by_bytes(load_requests(spark, tables_dir))


def response_size_quantiles_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return response_size_quantiles_approx(load_requests(spark, tables_dir))


def heavy_hitter_paths_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heavy_hitter_paths_approx(load_requests(spark, tables_dir))


def question_views_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return question_views(load_requests(spark, tables_dir), distinct_posts(spark, tables_dir))


def logged_in_activity_by_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logged_in_activity_by_country(load_requests(spark, tables_dir), read_table(spark, tables_dir, "accounts"))


def search_terms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_terms(load_requests(spark, tables_dir))


def late_arrival_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_arrival_report(load_requests(spark, tables_dir))


def log_file_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_file_gaps(read_table(spark, tables_dir, "access_log"))


def page_transitions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_transitions(load_requests(spark, tables_dir))


def client_behavior_outliers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return client_behavior_outliers(load_requests(spark, tables_dir))


def monthly_visitors_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_visitors_approx(daily_visitor_sketches(load_requests(spark, tables_dir)))


def daily_log_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the daily batch for the last received day on a table that already holds every
    earlier received day (added in one backfill run, as the daily runs before it would)."""
    raw = read_table(spark, tables_dir, "access_log")
    days = raw.agg(F.min(F.to_date("received_at")), F.max(F.to_date("received_at"))).first()
    root = output_dir(spark, "daily_log_batch")
    table = RequestTable(spark, root)
    if days[0] < days[1]:
        table.add_received(raw, days[0], days[1] - dt.timedelta(days=1))
    return daily_log_batch(spark, raw, root, days[1])
