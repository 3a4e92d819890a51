"""Jobs on how clients behave over time: visits open at once, crawlers' visits, failed logins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchcraft.functions.access_log import is_crawler_agent, url_path
from batchcraft.operators.sequences import with_previous, with_running_total
from batchcraft.operators.sessions import epoch_micros
from batchcraft.plans.access_log import is_page, load_requests, request_sessions, sessionize_visits
from batchcraft.session import shared_dir

LOGIN_PATH = "/users/login"
LOGIN_FAILED, LOGIN_SUCCEEDED = 401, 302


def concurrent_visits_peak(sessions: DataFrame) -> DataFrame:
    """(day, visits, peak, peak_at): the most sessions open at one instant of each day, and when first.

    A session is open from session_start to session_end, both included, on every day it
    touches. Openings and closings are summed per instant before they are put in order. Log
    times are whole seconds, so a day has at most 86,400 instants however many sessions it has.
    """
    first, last = F.to_date("session_start"), F.to_date("session_end")
    days = sessions.select("session_start", "session_end", F.explode(F.sequence(first, last)).alias("day"))
    midnight = F.col("day").cast("timestamp_ntz")
    opened = days.select("day", F.greatest("session_start", midnight).alias("at"), F.lit(1).alias("opened"), F.lit(0).alias("closed"))
    closed = days.filter(F.to_date("session_end") == F.col("day")).select(
        "day", F.col("session_end").alias("at"), F.lit(0).alias("opened"), F.lit(1).alias("closed")
    )
    instants = opened.unionByName(closed).groupBy("day", "at").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    # A session still counts at the instant it ends.
    running = instants.selectExpr(
        "day", "at", "opened",
        "sum(opened) OVER (PARTITION BY day ORDER BY at) - sum(closed) OVER (PARTITION BY day ORDER BY at) + closed AS open",
    )
    return running.groupBy("day").agg(
        F.sum("opened").alias("visits"),
        F.max("open").alias("peak"),
        F.min_by("at", F.struct(-F.col("open"), F.col("at"))).alias("peak_at"),
    )


def bot_sessions(reqs: DataFrame, min_pages: int = 5) -> DataFrame:
    """(day, kind, sessions, clients, hits, pages) of crawlers' sessions, by the day they start.

    A session is 'declared' if a request's agent names a crawler, and otherwise 'undeclared'
    if it has at least `min_pages` page views within one minute. Other sessions are left out.
    """
    minute = F.floor(epoch_micros(F.col("event_time")) / 60_000_000)
    rows = reqs.select(
        "client_ip",
        "event_time",
        F.floor(minute / 30).alias("half_hour"),
        is_page(url_path(F.col("target"))).alias("page"),
        is_crawler_agent(F.col("agent")).alias("declared"),
    )
    # Requests are summed up by half hours before sessions are found. Only a pause of more than
    # half an hour ends a session, so no half hour of a client holds parts of two.
    same_minute = Window.partitionBy("client_ip", "half_hour").orderBy(minute).rangeBetween(0, 0)
    rows = rows.withColumn("pages_in_minute", F.count_if("page").over(same_minute))
    half_hours = rows.groupBy("client_ip", "half_hour").agg(
        F.min("event_time").alias("event_time"),
        F.max("event_time").alias("last_time"),
        F.count(F.lit(1)).alias("hits"),
        F.count_if("page").alias("pages"),
        F.max("pages_in_minute").alias("busiest_minute"),
        F.max("declared").alias("declared"),
    )
    session = Window.partitionBy("client_ip", "session_start")
    kind = F.when(F.max("declared").over(session), "declared").when(
        F.max("busiest_minute").over(session) >= min_pages, "undeclared"
    )
    rows = request_sessions(half_hours, until="last_time").withColumn("kind", kind).filter(F.col("kind").isNotNull())
    return rows.groupBy(F.to_date("session_start").alias("day"), "kind").agg(
        F.count_if(F.col("event_time") == F.col("session_start")).alias("sessions"),
        F.count_distinct("client_ip").alias("clients"),
        F.sum("hits").alias("hits"),
        F.sum("pages").alias("pages"),
    )


def login_attack_patterns(reqs: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Runs of failed logins per client, and the successful login that ended them, if any.

    A run's failures follow each other by at most `gap_seconds`, without a successful login
    between them. The few logins are set aside first, so that the log is parsed once. succeeded_at and user_name belong to the client's next login, if it succeeds
    within the gap. Every login belongs to the run begun last before it, so runs are summed up
    without collecting a client's logins in one place.
    """
    shared_dir(reqs.sparkSession)
    order = ["event_time", "file_name", "byte_offset"]
    logins = reqs.filter(
        (F.col("method") == "POST") & (url_path(F.col("target")) == LOGIN_PATH)
        & F.col("status").isin(LOGIN_FAILED, LOGIN_SUCCEEDED)
    ).select("client_ip", *order, "user_name", (F.col("status") == LOGIN_FAILED).alias("failed")).checkpoint()
    rows = with_previous(logins, "client_ip", order, ["event_time", "failed"])
    pause = F.timestamp_diff("MICROSECOND", F.col("previous.event_time"), F.col("event_time"))
    after_failure = F.coalesce(F.col("previous.failed") & (pause <= gap_seconds * 1_000_000), F.lit(False))
    rows = rows.withColumn("after_failure", after_failure).drop("previous")
    rows = with_running_total(rows, "client_ip", order, F.col("failed") & ~F.col("after_failure"), "run")
    failed_at = F.when(F.col("failed"), F.col("event_time"))
    return rows.filter(F.col("failed") | F.col("after_failure")).groupBy("client_ip", "run").agg(
        F.min(failed_at).alias("started_at"),
        F.max(failed_at).alias("ended_at"),
        F.count_if("failed").alias("failures"),
        F.max(F.when(~F.col("failed"), F.col("event_time"))).alias("succeeded_at"),
        F.max(F.when(~F.col("failed"), F.col("user_name"))).alias("user_name"),
    )


# Job functions of (spark, tables_dir).


def concurrent_visits_peak_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return concurrent_visits_peak(sessionize_visits(load_requests(spark, tables_dir)))


def bot_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bot_sessions(load_requests(spark, tables_dir))


def login_attack_patterns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return login_attack_patterns(load_requests(spark, tables_dir))
