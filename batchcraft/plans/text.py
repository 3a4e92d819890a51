"""Text jobs over forum post bodies: counts, search, indexes and term statistics.

Each job has a DataFrame-level function (taking distinct posts) and a job function of
(spark, tables_dir). Posts are de-duplicated by post_id first, because the export
contains rows written twice.
"""

from __future__ import annotations

from collections import Counter

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchcraft.functions.text import adjacent_pairs, post_text, post_tokens, tag_set
from batchcraft.operators.ranking import top_k_per_group
from batchcraft.sources.tables import distinct_posts, question_posts

# Default grep pattern: a maximal run of ASCII letters holding one of three stems.
DEFAULT_GREP_PATTERN = r"[a-z]*(?:join|sort|merg)[a-z]*"


def token_rows(posts: DataFrame) -> DataFrame:
    """(post_id, word): one row per token occurrence."""
    return posts.select("post_id", F.explode(post_tokens(F.col("body"))).alias("word"))


def _counted(tokens: list[str] | None) -> list[tuple[str, int]]:
    return list(Counter(tokens if tokens is not None else ()).items())


def term_frequencies(posts: DataFrame) -> DataFrame:
    """(post_id, word, tf): occurrences of each word in each post.

    A post's words are counted within its row, so a task holds a batch of posts and never
    the words of its whole partition."""
    count = F.udf(_counted, "array<struct<word:string,tf:bigint>>", useArrow=True)
    counted = posts.select("post_id", F.explode(count(post_tokens(F.col("body")))).alias("t"))
    return counted.select("post_id", "t.word", "t.tf")


def word_count(posts: DataFrame) -> DataFrame:
    """(word, n): occurrences of every token. Partial aggregation runs before the shuffle,
    so a very frequent word costs one partial row per input partition."""
    return token_rows(posts).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def grep_count(posts: DataFrame, pattern: str = DEFAULT_GREP_PATTERN) -> DataFrame:
    """(match, n): each distinct non-overlapping match of `pattern` in post text."""
    matches = F.regexp_extract_all(post_text(F.col("body")), F.lit(pattern), F.lit(0))
    return (
        posts.select(F.explode(matches).alias("match"))
        .groupBy("match")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("match"))
    )


def inverted_index_postings(posts: DataFrame) -> DataFrame:
    """Flat postings (word, post_id, tf): the index as one row per posting, which
    never holds a whole posting list in one row."""
    return term_frequencies(posts)


def inverted_index(posts: DataFrame) -> DataFrame:
    """(word, df, postings): each word's posts with in-post frequencies, sorted by post_id.

    The nested form holds a word's whole posting list in one row; for corpora where
    common words occur in a large share of the posts use `inverted_index_postings`.
    """
    return (
        term_frequencies(posts)
        .groupBy("word")
        .agg(
            F.count(F.lit(1)).alias("df"),
            F.sort_array(F.collect_list(F.struct(F.col("post_id"), F.col("tf")))).alias("postings"),
        )
    )


def tf_idf(posts: DataFrame) -> DataFrame:
    """(post_id, word, tf, df, tf_idf) with tf_idf = tf * ln(N / df)."""
    n_posts = posts.count()
    tf = term_frequencies(posts)
    df = tf.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    # The document-frequency side has one row per word; AQE broadcasts it when the
    # measured vocabulary is small and otherwise splits hot words across tasks.
    return tf.join(df, "word").select(
        "post_id",
        "word",
        "tf",
        "df",
        (F.col("tf") * F.log(F.lit(float(n_posts)) / F.col("df"))).alias("tf_idf"),
    )


def bigram_count(posts: DataFrame) -> DataFrame:
    """(first, second, n): adjacent token pairs within a post."""
    toks = posts.select(post_tokens(F.col("body")).alias("t"))
    return (
        toks.select(F.explode(adjacent_pairs(F.col("t"), 1)).alias("p"))
        .groupBy(F.col("p.first").alias("first"), F.col("p.second").alias("second"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def term_cooccurrence(posts: DataFrame, min_count: int = 5) -> DataFrame:
    """(word_a, word_b, n): unordered pairs of different tokens 1 or 2 positions apart."""
    toks = posts.select(post_tokens(F.col("body")).alias("t"))
    pairs = toks.select(F.explode(F.concat(adjacent_pairs(F.col("t"), 1), adjacent_pairs(F.col("t"), 2))).alias("p"))
    return (
        pairs.filter(F.col("p.first") != F.col("p.second"))
        .select(
            F.least("p.first", "p.second").alias("word_a"),
            F.greatest("p.first", "p.second").alias("word_b"),
        )
        .groupBy("word_a", "word_b")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= min_count)
    )


def top_terms_per_tag(posts: DataFrame, k: int = 10, min_length: int = 3) -> DataFrame:
    """(tag, rank, word, n): the k most frequent words (of at least `min_length` code
    points) in the questions of each tag."""
    questions = posts.filter(F.col("post_type") == "question")
    words = (
        questions.select("post_id", F.explode(post_tokens(F.col("body"))).alias("word"))
        .filter(F.length("word") >= min_length)
        .groupBy("post_id", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    tags = questions.select("post_id", F.explode(tag_set(F.col("tags"))).alias("tag"))
    per_tag = words.join(tags, "post_id").groupBy("tag", "word").agg(F.sum("n").alias("n"))
    ranked = top_k_per_group(per_tag, ["tag"], [F.col("n").desc(), F.col("word")], k)
    return ranked.select("tag", "rank", "word", "n")


def token_lengths(posts: DataFrame) -> DataFrame:
    """(length, n): how many token occurrences have each length in code points.

    The histogram has one row per distinct length, so the length statistics below
    reduce billions of tokens to a few dozen rows before any global step.
    """
    return (
        posts.select(F.explode(post_tokens(F.col("body"))).alias("w"))
        .groupBy(F.length("w").alias("length"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def word_length_mean(posts: DataFrame) -> DataFrame:
    h = token_lengths(posts)
    return h.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("tokens"),
        (F.sum(F.col("length") * F.col("n")) / F.sum("n")).cast("double").alias("mean_length"),
    )


def word_length_stddev(posts: DataFrame) -> DataFrame:
    """Population standard deviation of token lengths, from the length histogram."""
    sums = token_lengths(posts).agg(
        F.sum("n").alias("tokens"),
        F.sum(F.col("n") * F.col("length")).cast("double").alias("s1"),
        F.sum(F.col("n") * F.col("length") * F.col("length")).cast("double").alias("s2"),
    )
    mean = F.col("s1") / F.col("tokens")
    return sums.select(
        F.coalesce(F.col("tokens"), F.lit(0)).cast("bigint").alias("tokens"),
        F.sqrt(F.greatest((F.col("s2") - F.col("s1") * mean) / F.col("tokens"), F.lit(0.0))).alias("stddev_length"),
    )


def word_length_median(posts: DataFrame) -> DataFrame:
    """Exact median of token lengths, found by walking the cumulative length histogram."""
    h = token_lengths(posts)
    hist = h.agg(F.sort_array(F.collect_list(F.struct("length", "n"))).alias("h"), F.sum("n").alias("tokens"))
    # Cumulative counts over the sorted histogram; the median is the mean of the values
    # at 1-based positions floor((N+1)/2) and ceil((N+1)/2).
    cum = F.transform(
        F.col("h"),
        lambda x, i: F.struct(
            x["length"].alias("length"),
            F.aggregate(F.slice(F.col("h"), 1, i + 1), F.lit(0).cast("bigint"), lambda acc, y: acc + y["n"]).alias("upto"),
        ),
    )

    def value_at(pos):
        return F.element_at(F.filter(F.col("c"), lambda x: x["upto"] >= pos), 1)["length"]

    lo = F.floor((F.col("tokens") + 1) / 2)
    hi = F.ceil((F.col("tokens") + 1) / 2)
    return hist.select(cum.alias("c"), "tokens").select(
        F.coalesce(F.col("tokens"), F.lit(0)).cast("bigint").alias("tokens"),
        ((value_at(lo) + value_at(hi)) / 2.0).cast("double").alias("median_length"),
    )


def shingles(tokens, size: int = 5):
    """array<string> of the distinct runs of `size` consecutive tokens (joined by a space,
    which never occurs inside a token); null for fewer than `size` tokens.

    The runs are built from `size` shifted slices zipped together, so the token array is
    read a fixed number of times per post rather than once per run."""
    n = F.size(tokens)
    length = n - (size - 1)
    shifted = F.arrays_zip(*[F.slice(tokens, j + 1, F.greatest(length, F.lit(1))).alias(f"t{j}") for j in range(size)])
    runs = F.transform(shifted, lambda z: F.concat_ws(" ", *[z[f"t{j}"] for j in range(size)]))
    return F.when(n >= size, F.array_distinct(runs))


def near_duplicate_posts(
    posts: DataFrame, threshold: float = 0.8, shingle: int = 5, bands: int = 20, rows: int = 5, seed: int = 17
) -> DataFrame:
    """(post_a, post_b, jaccard): pairs of posts whose shingle sets have Jaccard similarity
    of at least `threshold`, found with MinHash signatures and banding (locality-
    sensitive hashing) instead of comparing all pairs.

    Shingles are exploded to rows and each post's bands x rows minimum hashes are plain
    `min` aggregations (generated code, partial before the shuffle). Posts that agree on
    all minima of at least one band become candidates; a pair with similarity J is a
    candidate with probability 1 - (1 - J^rows)^bands (0.9996 at 0.8 with the defaults,
    above 1 - 1e-7 at 0.9). Candidates are checked with their exact similarity, from
    shingle sets rebuilt only for candidate posts, so every reported pair meets the
    threshold. The candidate work grows with the number of similar pairs, not with the
    square of the number of posts."""
    k = bands * rows
    bodies = posts.select("post_id", "body")
    shingle_rows = (
        bodies.select("post_id", post_tokens(F.col("body")).alias("t"))
        .select("post_id", F.explode(shingles(F.col("t"), shingle)).alias("s"))
        .select("post_id", F.xxhash64("s").alias("h"))
    )
    minima = shingle_rows.groupBy("post_id").agg(
        *[F.min(F.xxhash64(F.lit(seed * 1000 + i), F.col("h"))).alias(f"m{i}") for i in range(k)]
    )
    keys = [F.xxhash64(F.lit(b), *[F.col(f"m{b * rows + j}") for j in range(rows)]) for b in range(bands)]
    # Both sides of the band self-join read the band keys (a few longs per post), so they
    # are kept once instead of recomputing the signatures from the text twice.
    band_keys = minima.select("post_id", F.posexplode(F.array(*keys)).alias("band", "key")).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    a = band_keys.select(F.col("post_id").alias("post_a"), "band", "key")
    b = band_keys.select(F.col("post_id").alias("post_b"), "band", "key")
    candidates = a.join(b, ["band", "key"]).filter(F.col("post_a") < F.col("post_b")).select("post_a", "post_b").distinct()
    involved = candidates.select(F.col("post_a").alias("post_id")).union(candidates.select(F.col("post_b").alias("post_id")))
    sets = (
        bodies.join(involved.distinct(), "post_id", "left_semi")
        .select("post_id", post_tokens(F.col("body")).alias("t"))
        .select("post_id", shingles(F.col("t"), shingle).alias("sh"))
    )
    checked = (
        candidates.join(sets.select(F.col("post_id").alias("post_a"), F.col("sh").alias("sa")), "post_a")
        .join(sets.select(F.col("post_id").alias("post_b"), F.col("sh").alias("sb")), "post_b")
        .select(
            "post_a", "post_b",
            (F.size(F.array_intersect("sa", "sb")) / F.size(F.array_union("sa", "sb"))).alias("jaccard"),
        )
    )
    return checked.filter(F.col("jaccard") >= threshold)


# Job functions of (spark, tables_dir).


def word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_count(distinct_posts(spark, tables_dir))


def grep_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grep_count(distinct_posts(spark, tables_dir))


def inverted_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inverted_index(distinct_posts(spark, tables_dir))


def inverted_index_postings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inverted_index_postings(distinct_posts(spark, tables_dir))


def tf_idf_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tf_idf(distinct_posts(spark, tables_dir))


def bigram_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bigram_count(distinct_posts(spark, tables_dir))


def term_cooccurrence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return term_cooccurrence(distinct_posts(spark, tables_dir))


def top_terms_per_tag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_terms_per_tag(question_posts(spark, tables_dir))


def near_duplicate_posts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return near_duplicate_posts(distinct_posts(spark, tables_dir))


def word_length_mean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_length_mean(distinct_posts(spark, tables_dir))


def word_length_median_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_length_median(distinct_posts(spark, tables_dir))


def word_length_stddev_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_length_stddev(distinct_posts(spark, tables_dir))


__all__ = [
    "word_count",
    "grep_count",
    "inverted_index",
    "inverted_index_postings",
    "tf_idf",
    "bigram_count",
    "term_cooccurrence",
    "top_terms_per_tag",
    "word_length_mean",
    "word_length_median",
    "word_length_stddev",
]
