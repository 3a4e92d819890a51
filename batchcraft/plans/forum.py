"""Forum export jobs: ingest, tag statistics, threads, reference checks and exports.

The export holds rows written twice (equal post_id); every job starts from one row per
post_id. Tags are the names written between '<' and '>', lower-cased.
"""

from __future__ import annotations

import hashlib
import math
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchcraft.functions.cleaning import strip_ws
from batchcraft.functions.text import tag_list, tag_set
from batchcraft.operators.bloom import bloom_semi_join
from batchcraft.operators.dedup import first_per_key
from batchcraft.operators.ordering import sorted_checkpoint, with_position
from batchcraft.operators.quantiles import exact_median
from batchcraft.operators.ranking import top_k
from batchcraft.session import output_dir
from batchcraft.sources.tables import SCHEMAS, distinct_posts, question_posts, read_table

EXPORT_COLUMNS = [
    "post_id", "post_type", "parent_id", "accepted_answer_id", "owner_id", "created_at", "last_activity_at", "score",
    "view_count", "title", "tags", "body", "moderation",
]
POST_TYPES = ["question", "answer", "tag_wiki"]


def questions_of(posts: DataFrame) -> DataFrame:
    return posts.filter(F.col("post_type") == "question")


def question_tags(posts: DataFrame) -> DataFrame:
    """(post_id, created_at, tag): one row per question and distinct tag."""
    return questions_of(posts).select("post_id", "created_at", F.explode(tag_set(F.col("tags"))).alias("tag"))


# Ingest.


def reject_reason(posts: DataFrame) -> Column:
    title_blank = F.col("title").isNull() | (strip_ws(F.col("title")) == "")
    return (
        F.when(~F.coalesce(F.col("post_type").isin(*POST_TYPES), F.lit(False)), F.lit("bad_post_type"))
        .when((F.col("post_type") == "answer") & F.col("parent_id").isNull(), F.lit("answer_without_parent"))
        .when((F.col("post_type") == "question") & title_blank, F.lit("question_without_title"))
    )


def ingest_posts(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): accepted posts with tag_list, trimmed title and created_month;
    rejected posts as (post_id, reason)."""
    flagged = posts.withColumn("_reason", reject_reason(posts))
    accepted = flagged.filter(F.col("_reason").isNull()).select(
        "post_id", "post_type", "parent_id", "accepted_answer_id", "owner_id", "created_at", "last_activity_at", "score",
        "view_count",
        strip_ws(F.col("title")).alias("title"),
        F.coalesce(F.array_distinct(tag_list(F.col("tags"))), F.array().cast("array<string>")).alias("tag_list"),
        "body", "moderation",
        F.trunc(F.to_date("created_at"), "month").alias("created_month"),
    )
    rejected = flagged.filter(F.col("_reason").isNotNull()).select("post_id", F.col("_reason").alias("reason"))
    return accepted, rejected


def forum_posts_ingest(spark: SparkSession, raw: DataFrame, out: str) -> DataFrame:
    accepted, rejected = ingest_posts(first_per_key(raw, ["post_id"]))
    (
        accepted.hint("rebalance", "created_month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("created_month")
        .parquet(f"{out}/posts")
    )
    rejected.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/posts")


# Tags.


def tag_counts(posts: DataFrame) -> DataFrame:
    return question_tags(posts).groupBy("tag").agg(
        F.count(F.lit(1)).alias("questions"), F.min("created_at").alias("first_used"), F.max("created_at").alias("last_used")
    )


def frequent_tag_sets(posts: DataFrame, min_support: int | None = None) -> DataFrame:
    """Tag sets of size 2 and 3 carried by at least `min_support` questions (default: the
    larger of 2 and 0.1% of the questions, rounded up), mined with Spark's parallel
    FP-growth."""
    from pyspark.ml.fpm import FPGrowth

    # One tag set per question, read by the count and by every FP-growth pass.
    baskets = questions_of(posts).select(tag_set(F.col("tags")).alias("items")).persist()
    n_questions = baskets.count()
    if n_questions == 0:
        return posts.sparkSession.createDataFrame([], "tags array<string>, size int, support bigint")
    if min_support is None:
        min_support = max(2, math.ceil(0.001 * n_questions))
    # FP-growth keeps itemsets with count >= ceil(minSupport * n); half a question below
    # the integer threshold makes that ceiling exactly min_support.
    model = FPGrowth(itemsCol="items", minSupport=(min_support - 0.5) / n_questions).fit(baskets)
    sets = model.freqItemsets.select(F.sort_array("items").alias("tags"), F.col("freq").alias("support"))
    return sets.filter(F.size("tags").between(2, 3)).select(
        "tags", F.size("tags").cast("int").alias("size"), F.col("support").cast("bigint").alias("support")
    )


# Per-account and per-question reports.


def user_post_stats(posts: DataFrame) -> DataFrame:
    return (
        posts.filter(F.col("owner_id").isNotNull())
        .groupBy("owner_id")
        .agg(
            F.min("created_at").alias("first_post_at"),
            F.max("created_at").alias("last_post_at"),
            F.count(F.lit(1)).alias("posts"),
            F.count_if(F.col("post_type") == "question").alias("questions"),
            F.count_if(F.col("post_type") == "answer").alias("answers"),
            F.coalesce(F.sum("score"), F.lit(0)).cast("bigint").alias("total_score"),
        )
    )


def answer_time_by_tag(posts: DataFrame) -> DataFrame:
    first_answer = (
        posts.filter(F.col("post_type") == "answer")
        .groupBy(F.col("parent_id").alias("post_id"))
        .agg(F.min("created_at").alias("answered_at"))
    )
    waits = question_tags(posts).join(first_answer, "post_id").select(
        "tag", (F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("answered_at")) / 3.6e9).alias("wait_h")
    )
    spread = waits.groupBy("tag").agg(F.stddev_samp("wait_h").alias("stddev_wait_h"))
    median = exact_median(waits, ["tag"], "wait_h", out="median_wait_h")
    return median.join(spread, "tag").select(
        "tag", F.col("n").alias("answered"), "median_wait_h", "stddev_wait_h"
    )


def top_users_by_reputation(accounts: DataFrame, posts: DataFrame, k: int = 10) -> DataFrame:
    top = top_k(accounts, [F.col("reputation").desc(), F.col("account_id")], k)
    # Only the k chosen owners' posts are counted: a broadcast semi join on k ids.
    ids = top.select(F.col("account_id").alias("owner_id"))
    counts = posts.join(F.broadcast(ids), "owner_id", "left_semi").groupBy("owner_id").agg(F.count(F.lit(1)).alias("posts"))
    return (
        top.join(F.broadcast(counts), top["account_id"] == counts["owner_id"], "left")
        .select("rank", "account_id", "user_name", "reputation", F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"))
    )


def posts_with_owner(posts: DataFrame, accounts: DataFrame) -> DataFrame:
    owners = accounts.select(
        F.col("account_id").alias("owner_id"), F.col("user_name").alias("owner_name"), F.col("country").alias("owner_country")
    )
    # Hot owners make skewed join keys; AQE splits skewed partitions of the posts side.
    return posts.select("post_id", "post_type", "owner_id", "created_at", "score").join(owners, "owner_id", "left").select(
        "post_id", "post_type", "owner_id", "created_at", "score", "owner_name", "owner_country"
    )


ANSWER_TYPE = "array<struct<post_id:bigint,owner_id:bigint,created_at:timestamp_ntz,score:int,accepted:boolean>>"


def question_threads(posts: DataFrame) -> DataFrame:
    """One nested row per question with its answers sorted by (created_at, post_id).

    A question's answers form one array, so the thread of a question with very many
    answers is one large row; answers are grouped by parent first so that only
    answers, not question bodies, are shuffled into the groups."""
    q = questions_of(posts).select("post_id", strip_ws(F.col("title")).alias("title"), "created_at", "score",
                                   "accepted_answer_id")
    answers = posts.filter(F.col("post_type") == "answer").select(
        F.col("parent_id").alias("post_id"),
        F.struct(
            F.col("created_at").alias("created_at"), F.col("post_id").alias("post_id"), F.col("owner_id").alias("owner_id"),
            F.col("score").alias("score"),
        ).alias("a"),
    )
    grouped = answers.groupBy("post_id").agg(F.sort_array(F.collect_list("a")).alias("answers"))
    joined = q.join(grouped, "post_id", "left")
    shaped = F.transform(
        F.coalesce(F.col("answers"), F.array()),
        lambda a: F.struct(
            a["post_id"].alias("post_id"), a["owner_id"].alias("owner_id"), a["created_at"].alias("created_at"),
            a["score"].alias("score"), F.coalesce(a["post_id"] == F.col("accepted_answer_id"), F.lit(False)).alias("accepted"),
        ),
    )
    return joined.select("post_id", "title", "created_at", "score", shaped.cast(ANSWER_TYPE).alias("answers"))


NO_TAG = "_none"


def posts_by_tag_folders(spark: SparkSession, posts: DataFrame, out: str) -> DataFrame:
    """Write each question once under every one of its tags as Hive-style folders tag=<name>.

    Untagged questions are under '_none'. A tag name that starts with an underscore has one
    more in the folder's name, so it cannot meet '_none'. Spark escapes characters that are
    unsafe in a path and unescapes them on read; the tag is read back as a string, so names
    that look like numbers or dates stay exactly as written. Empty names are no tags.
    Returns (tag, written) counted from the written folders, '_none' for untagged questions.
    """
    tags = F.filter(tag_set(F.col("tags")), lambda t: t != "")
    folders = F.transform(tags, lambda t: F.when(t.startswith("_"), F.concat(F.lit("_"), t)).otherwise(t))
    rows = questions_of(posts).withColumn("tag", F.explode(F.when(F.size(tags) > 0, folders).otherwise(F.array(F.lit(NO_TAG)))))
    rows.select(*EXPORT_COLUMNS, "tag").hint("rebalance", "tag").write.mode("overwrite").partitionBy("tag").parquet(out)
    written = spark.read.schema(SCHEMAS["forum_posts"] + ", tag string").parquet(out)
    counts = written.groupBy("tag").agg(F.count(F.lit(1)).alias("written"))
    return counts.withColumn("tag", F.regexp_replace("tag", "^__", "_"))



def reputation_bloom_filter(posts: DataFrame, accounts: DataFrame, min_reputation: int = 1000) -> DataFrame:
    """Posts whose owner probably has reputation >= min_reputation, selected by a Bloom
    filter of those accounts' ids (target false-positive rate 0.5%)."""
    high = accounts.filter(F.col("reputation") >= min_reputation).select("account_id")
    return bloom_semi_join(posts.select("post_id", "owner_id"), "owner_id", high, "account_id", fpp=0.005)


def random_sample_posts(posts: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample decided by a hash of (seed, post_id) alone, so the same seed gives
    the same sample however the input is partitioned."""
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("post_id")), F.lit(1 << 53)) / float(1 << 53)
    return posts.filter(u < fraction).select(*EXPORT_COLUMNS)


def orphan_references(posts: DataFrame, accounts: DataFrame) -> DataFrame:
    questions = questions_of(posts).select(F.col("post_id").alias("q_id"))
    answers = posts.filter(F.col("post_type") == "answer")
    missing_parent = answers.join(questions, answers["parent_id"] == questions["q_id"], "left_anti").select(
        "post_id", F.lit("missing_parent").alias("problem"), F.col("parent_id").alias("ref_id")
    )
    ans = answers.select(F.col("post_id").alias("a_id"), F.col("parent_id").alias("a_parent"))
    q = questions_of(posts).filter(F.col("accepted_answer_id").isNotNull())
    missing_accepted = q.join(
        ans, (q["accepted_answer_id"] == ans["a_id"]) & (q["post_id"] == ans["a_parent"]), "left_anti"
    ).select("post_id", F.lit("missing_accepted").alias("problem"), F.col("accepted_answer_id").alias("ref_id"))
    ids = accounts.select(F.col("account_id"))
    owned = posts.filter(F.col("owner_id").isNotNull())
    missing_owner = owned.join(ids, owned["owner_id"] == ids["account_id"], "left_anti").select(
        "post_id", F.lit("missing_owner").alias("problem"), F.col("owner_id").alias("ref_id")
    )
    return missing_parent.unionByName(missing_accepted).unionByName(missing_owner)


def _combinations(arr: Column, m: int) -> Column:
    """array<array<string>> of all m-element combinations of `arr`, in index order."""
    n = F.size(arr)

    def rec(prev, depth, chosen):
        idx = F.sequence(F.lit(0), n - 1)
        idx = idx if prev is None else F.filter(idx, lambda x: x > prev)
        if depth == m - 1:
            return F.transform(idx, lambda i: F.array(*[F.get(arr, c) for c in chosen], F.get(arr, i)))
        return F.flatten(F.transform(idx, lambda i: rec(i, depth + 1, chosen + [i])))

    return F.when(n >= m, rec(None, 0, [])).otherwise(F.array().cast("array<array<string>>"))


def shared_tag_question_pairs(posts: DataFrame, min_shared: int = 4) -> DataFrame:
    """Pairs of questions sharing at least `min_shared` tags.

    Each question is keyed by every `min_shared`-subset of its sorted tags; two
    questions meet under a key exactly when they share those tags. A pair sharing more
    tags meets under several keys, so it is kept only under the first `min_shared`
    tags of its sorted common tags, and every pair is produced once with no
    de-duplication shuffle. The work is proportional to the output. A key held by very
    many questions is a skewed join key, which AQE splits across tasks.
    """
    q = questions_of(posts).select("post_id", F.sort_array(tag_set(F.col("tags"))).alias("tags"))
    members = q.select("post_id", "tags", F.explode(_combinations(F.col("tags"), min_shared)).alias("key"))
    a = members.select(F.col("post_id").alias("post_a"), F.col("tags").alias("tags_a"), "key")
    b = members.select(F.col("post_id").alias("post_b"), F.col("tags").alias("tags_b"), "key")
    pairs = a.join(b, "key").filter(F.col("post_a") < F.col("post_b"))
    common = F.array_intersect("tags_a", "tags_b")
    return pairs.filter(F.slice(common, 1, min_shared) == F.col("key")).select(
        "post_a", "post_b", F.size(common).cast("int").alias("shared")
    )


def posts_total_order_sort(spark: SparkSession, posts: DataFrame, out: str) -> DataFrame:
    """Write all posts in one global order (score descending, created_at, post_id) as
    files whose file-name order is that order, and return (position, post_id, score,
    created_at) read back from them."""
    order = [F.col("score").desc(), F.col("created_at").asc(), F.col("post_id").asc()]
    ranked = with_position(sorted_checkpoint(posts.select("post_id", "score", "created_at"), order))
    ranked.select("position", "post_id", "score", "created_at").write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def pseudonym(value: Column, key: str) -> Column:
    """Keyed pseudonym: SHA-256 of (key, value, key), hex, 24 characters. Without the key
    the pseudonym cannot be recomputed from an id."""
    inner = F.sha2(F.concat(F.lit(key), F.lit(":"), value.cast("string")), 256)
    return F.substring(F.sha2(F.concat(F.lit(key), F.lit(":"), inner), 256), 1, 24)


def anonymize_shuffle(posts: DataFrame, accounts: DataFrame, key: str, seed: int = 11) -> DataFrame:
    """Posts for sharing outside the team: owner ids replaced by keyed pseudonyms
    (equal owners share a pseudonym), the owner's country kept as a coarse attribute,
    and rows in random order. Ids of other posts are kept so threads stay intact."""
    countries = accounts.select(F.col("account_id").alias("owner_id"), F.upper(strip_ws(F.col("country"))).alias("owner_country"))
    joined = posts.join(countries, "owner_id", "left")
    cols = [c for c in EXPORT_COLUMNS if c != "owner_id"]
    return (
        joined.select(*cols, F.when(F.col("owner_id").isNotNull(), pseudonym(F.col("owner_id"), key)).alias("owner_pseudonym"),
                      "owner_country")
        .orderBy(F.rand(seed))
    )


# Job functions of (spark, tables_dir).


def forum_posts_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forum_posts_ingest(spark, read_table(spark, tables_dir, "forum_posts"), output_dir(spark, "forum_posts_ingest"))


def tag_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_counts(question_posts(spark, tables_dir))


def frequent_tag_sets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frequent_tag_sets(question_posts(spark, tables_dir))


def user_post_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_post_stats(distinct_posts(spark, tables_dir))


def answer_time_by_tag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return answer_time_by_tag(distinct_posts(spark, tables_dir))


def top_users_by_reputation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_users_by_reputation(read_table(spark, tables_dir, "accounts"), distinct_posts(spark, tables_dir))


def posts_with_owner_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return posts_with_owner(distinct_posts(spark, tables_dir), read_table(spark, tables_dir, "accounts"))


def question_threads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return question_threads(distinct_posts(spark, tables_dir))


def posts_by_tag_folders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return posts_by_tag_folders(spark, question_posts(spark, tables_dir), output_dir(spark, "posts_by_tag"))


def reputation_bloom_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reputation_bloom_filter(distinct_posts(spark, tables_dir), read_table(spark, tables_dir, "accounts"))


def random_sample_posts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return random_sample_posts(distinct_posts(spark, tables_dir))


def orphan_references_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_references(distinct_posts(spark, tables_dir), read_table(spark, tables_dir, "accounts"))


def shared_tag_question_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shared_tag_question_pairs(question_posts(spark, tables_dir))


def posts_total_order_sort_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return posts_total_order_sort(spark, distinct_posts(spark, tables_dir), output_dir(spark, "posts_sorted"))


def pseudonym_key(spark: SparkSession) -> str:
    """The pseudonym key from the session setting `spark.batchcraft.pseudonym.key`; when it
    is unset a random key is made for this run (pseudonyms then differ between runs)."""
    key = spark.conf.get("spark.batchcraft.pseudonym.key", None)
    return key or hashlib.sha256(secrets.token_bytes(32)).hexdigest()


def anonymize_shuffle_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anonymize_shuffle(distinct_posts(spark, tables_dir), read_table(spark, tables_dir, "accounts"), pseudonym_key(spark))
