"""Account snapshot and change-feed jobs: cleaning, reports, merge and history.

The change feed is applied per account in change_seq order. Copies of one change_seq
are one change. Writes go through a new folder per run and readers are pointed at it
only after the write commits, so a reader sees the old or the new table, never a mix.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchcraft.functions.cleaning import country_or_unknown, normalized_country, normalized_email, null_if_empty, strip_ws
from batchcraft.functions.text import nfc
from batchcraft.operators.ordering import sorted_checkpoint, with_position
from batchcraft.session import output_dir
from batchcraft.sources.storage import publish
from batchcraft.sources.tables import read_table

ACCOUNT_COLUMNS = [
    "account_id", "user_name", "email", "display_name", "country", "created_at", "last_modified_at", "reputation",
    "birth_year",
]
VALUE_COLUMNS = ["user_name", "email", "display_name", "country", "reputation"]


def duplicate_accounts_by_email(accounts: DataFrame) -> DataFrame:
    rows = accounts.select(normalized_email(F.col("email")).alias("email"), "account_id").filter(
        F.col("email").isNotNull()
    )
    return (
        rows.groupBy("email")
        .agg(F.count(F.lit(1)).alias("accounts"), F.sort_array(F.collect_list("account_id")).alias("account_ids"))
        .filter(F.col("accounts") >= 2)
    )


def accounts_by_country(accounts: DataFrame) -> DataFrame:
    return accounts.groupBy(country_or_unknown(F.col("country")).alias("country")).agg(
        F.count(F.lit(1)).alias("accounts"),
        F.avg("reputation").alias("mean_reputation"),
        F.max("reputation").alias("max_reputation"),
    )


def _changed(new: Column, old: Column) -> Column:
    return (~new.eqNullSafe(old)).cast("int")


def account_clean(accounts: DataFrame) -> DataFrame:
    """Standardize e-mail, display name, country and birth year; `fixes` counts changed fields."""
    email = normalized_email(F.col("email"))
    display = null_if_empty(strip_ws(nfc(F.col("display_name"))))
    country = normalized_country(F.col("country"))
    birth = F.when((F.col("birth_year") > 1900) & (F.col("birth_year") < 2015), F.col("birth_year"))
    fixes = (
        _changed(email, F.col("email"))
        + _changed(display, F.col("display_name"))
        + _changed(country, F.col("country"))
        + _changed(birth, F.col("birth_year"))
    )
    return accounts.select(
        "account_id",
        "user_name",
        email.alias("email"),
        display.alias("display_name"),
        country.alias("country"),
        "created_at",
        "last_modified_at",
        "reputation",
        birth.alias("birth_year"),
        fixes.cast("int").alias("fixes"),
    )


def distinct_changes(updates: DataFrame) -> DataFrame:
    return updates.dropDuplicates(["change_seq"])


def account_change_counts(updates: DataFrame) -> DataFrame:
    return (
        distinct_changes(updates)
        .groupBy(F.to_date("changed_at").alias("day"), "op")
        .agg(F.count(F.lit(1)).alias("changes"), F.count_distinct("account_id").alias("accounts"))
    )


def merge_changes(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Current accounts after applying the change feed to the snapshot.

    Per account, the last change (by change_seq) decides presence and values. An account
    was made present by a change (which sets created_at and clears the birth year) when
    an insert or update follows a delete, or opens the feed of an account missing from
    the snapshot; the latest such change is the first insert or update after the last
    delete. Everything is found with partial aggregations and one join of the changes
    with a per-account summary, so an account with a very large share of the feed is
    still processed by many tasks (the join's skewed key is split by AQE)."""
    changes = distinct_changes(updates)
    in_snapshot = snapshot.select("account_id", F.lit(True).alias("_in_snap"))
    summary = changes.groupBy("account_id").agg(
        F.max_by(F.struct("op", "changed_at", *VALUE_COLUMNS), "change_seq").alias("last"),
        F.max(F.when(F.col("op") == "D", F.col("change_seq"))).alias("_last_delete"),
    )
    upserts = changes.filter(F.col("op").isin("I", "U")).join(summary.select("account_id", "_last_delete"), "account_id")
    revival = (
        upserts.filter(F.col("_last_delete").isNull() | (F.col("change_seq") > F.col("_last_delete")))
        .groupBy("account_id")
        .agg(F.min_by("changed_at", "change_seq").alias("_first_upsert_at"))
    )
    last = summary.join(revival, "account_id", "left").join(in_snapshot, "account_id", "left")
    # Made present: after a delete, or as the first change of an account not in the snapshot.
    revived = F.col("_first_upsert_at").isNotNull() & (F.col("_last_delete").isNotNull() | F.col("_in_snap").isNull())
    last = last.select(
        "account_id", "last", F.when(revived, F.col("_first_upsert_at")).alias("_revived_at"), revived.alias("_revived")
    )
    joined = snapshot.join(last, "account_id", "full_outer")
    changed = F.col("last").isNotNull()
    was_revived = F.coalesce(F.col("_revived"), F.lit(False))

    def pick(c: str) -> Column:
        return F.when(changed, F.col(f"last.{c}")).otherwise(F.col(c))

    return joined.filter(~changed | (F.col("last.op") != "D")).select(
        "account_id",
        *[pick(c).alias(c) for c in ["user_name", "email", "display_name", "country"]],
        F.when(was_revived, F.col("_revived_at")).otherwise(F.col("created_at")).alias("created_at"),
        F.when(changed, F.col("last.changed_at")).otherwise(F.col("last_modified_at")).alias("last_modified_at"),
        pick("reputation").alias("reputation"),
        F.when(was_revived, F.lit(None).cast("int")).otherwise(F.col("birth_year")).alias("birth_year"),
    )


def account_snapshot_merge(spark: SparkSession, snapshot: DataFrame, updates: DataFrame, out: str) -> DataFrame:
    """Apply the change feed and publish the accounts as the current version under `out`.

    Readers find it by `current_version`, and see the old table or the new one.

    Running it again with the same changes on its own result changes nothing: the
    result of a change depends only on the last change per account and on whether the
    account was absent before it, which replaying the same changes leaves as it was.
    """
    version = publish(out, {"accounts": merge_changes(snapshot, updates)})
    return spark.read.parquet(f"{version}/accounts").select(*ACCOUNT_COLUMNS)


def account_history(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per account version with its validity interval.

    Events per account in change_seq order are the snapshot row (first) and every
    change. Each snapshot row, insert and update opens a version; a version is valid
    until the next event of the account, whatever it is (the next version, or a delete).

    Events are sorted globally by (account_id, order) with range partitioning and given
    positions (`with_position`), so an account with very many changes is spread over
    many tasks: an event's successor is the event at the next position (an equi-join on
    the position), and version numbers come from running counts of opening events."""
    snap = snapshot.select(
        "account_id",
        F.lit(-1).cast("bigint").alias("_order"),
        F.lit("S").alias("op"),
        F.col("last_modified_at").alias("at"),
        *VALUE_COLUMNS,
    )
    changes = distinct_changes(updates).select(
        "account_id", F.col("change_seq").alias("_order"), "op", F.col("changed_at").alias("at"), *VALUE_COLUMNS
    )
    events = snap.unionByName(changes).withColumn("_opens", (F.col("op") != "D").cast("long"))
    ranked = with_position(sorted_checkpoint(events, [F.col("account_id"), F.col("_order")]), "_pos")
    nxt = ranked.select(
        (F.col("_pos") - 1).alias("_pos"), F.col("account_id").alias("_next_account"), F.col("at").alias("_next_at")
    )
    # Version numbers: opening events get positions of their own in one more range-sorted
    # pass, numbered from the account's first opening event.
    opens = ranked.filter(F.col("_opens") == 1).select("account_id", "_pos")
    opens_ranked = with_position(sorted_checkpoint(opens, [F.col("_pos")]), "_open_pos")
    open_firsts = opens_ranked.groupBy("account_id").agg(F.min("_open_pos").alias("_first_open"))
    versions = (
        opens_ranked.join(open_firsts, "account_id")
        .select("_pos", (F.col("_open_pos") - F.col("_first_open") + 1).cast("int").alias("version"))
    )
    out = (
        ranked.filter(F.col("_opens") == 1)
        .join(versions, "_pos")
        .join(nxt, "_pos", "left")
        .select(
            "account_id",
            "version",
            *VALUE_COLUMNS,
            F.col("at").alias("valid_from"),
            F.when(F.col("_next_account") == F.col("account_id"), F.col("_next_at")).alias("valid_to"),
        )
    )
    return out.withColumn("is_current", F.col("valid_to").isNull())


# Job functions of (spark, tables_dir).


def duplicate_accounts_by_email_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_accounts_by_email(read_table(spark, tables_dir, "accounts"))


def accounts_by_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accounts_by_country(read_table(spark, tables_dir, "accounts"))


def account_clean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = output_dir(spark, "account_clean")
    account_clean(read_table(spark, tables_dir, "accounts")).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def account_change_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return account_change_counts(read_table(spark, tables_dir, "account_updates"))


def account_snapshot_merge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return account_snapshot_merge(
        spark,
        read_table(spark, tables_dir, "accounts"),
        read_table(spark, tables_dir, "account_updates"),
        output_dir(spark, "accounts"),
    )


def account_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = output_dir(spark, "account_history")
    history = account_history(read_table(spark, tables_dir, "accounts"), read_table(spark, tables_dir, "account_updates"))
    history.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)
