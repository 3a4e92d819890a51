"""Declared schemas of the raw input tables and a reader that applies them.

Reading with a declared schema (instead of inferring it from the files) keeps a job's
types stable when files change, and lets Spark prune columns and push filters down
to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

SCHEMAS = {
    "access_log": "file_name string, byte_offset bigint, received_at timestamp_ntz, line string",
    "weather_records": "source_file string, line_no bigint, line string",
    "stations": (
        "station_id string, usaf string, wban string, station_name string, country string, "
        "latitude double, longitude double, elevation_m double, begin_date date, end_date date"
    ),
    "accounts": (
        "account_id bigint, user_name string, email string, display_name string, country string, "
        "created_at timestamp_ntz, last_modified_at timestamp_ntz, reputation int, birth_year int"
    ),
    "account_updates": (
        "change_seq bigint, account_id bigint, op string, changed_at timestamp_ntz, user_name string, "
        "email string, display_name string, country string, reputation int"
    ),
    "forum_posts": (
        "post_id bigint, post_type string, parent_id bigint, accepted_answer_id bigint, owner_id bigint, "
        "created_at timestamp_ntz, last_activity_at timestamp_ntz, score int, view_count int, "
        "title string, tags string, body string, moderation string"
    ),
    "crawl_fetches": (
        "fetch_id bigint, url string, segment string, fetched_at timestamp_ntz, http_status int, "
        "fetch_error string, content_type string, redirect_to string, body string"
    ),
    "sort_records": "rec_key binary, row_id bigint, payload string",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table from `tables_dir` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One raw table of `tables_dir` as a stream of its files, be it one file or a folder of files."""
    # As a pattern, the path may be a file: Spark takes a plain path of a stream for a folder.
    return spark.readStream.schema(SCHEMAS[name]).parquet(f"{tables_dir.rstrip('/')}/{{{name}.parquet}}")


def distinct_posts(spark: SparkSession, tables_dir: str, where: Column | None = None) -> DataFrame:
    """forum_posts with export copies removed: rows with equal post_id are copies.

    Copies are equal rows, so a row filter `where` gives the same result before or
    after de-duplication; applied before, it reaches the Parquet scan and fewer rows
    are shuffled."""
    from batchcraft.operators.dedup import first_per_key

    posts = read_table(spark, tables_dir, "forum_posts")
    if where is not None:
        posts = posts.filter(where)
    return first_per_key(posts, ["post_id"])


def question_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct forum posts of type question."""
    from pyspark.sql import functions as F

    return distinct_posts(spark, tables_dir, F.col("post_type") == "question")
