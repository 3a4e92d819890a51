"""Quality rules: a table of thresholds compiled into one projection of built-in functions.

Each rule bounds a measure of the text, such as its mean word length, its share of
symbols, its number of different stop words, or its share of repeated lines. The measures are columns, and
the verdict is a single expression over them. No Python runs on the rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchcraft.llm.corpus import read_corpus, words

SYMBOLS = "#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is was for that with this are by on from it as be at or an "
    "der die das und den dem nicht mit von sich ist im auf ein eine für zu des "
    "le la les de des et est dans que qui en un une pour par sur pas du au "
    "el los las del y se una con no por para su al lo como"
).split()


@dataclass(frozen=True)
class Rule:
    """Texts of `min_words` words or more keep `low` <= measure <= `high`."""

    measure: str
    low: float | None = None
    high: float | None = None
    min_words: int = 0


RULES = (
    Rule("mean_word_chars", low=2.0, high=15.0),
    Rule("symbols_per_word", high=0.1),
    Rule("n_stop_words", low=2, min_words=50),
    Rule("repeated_line_share", high=0.3),
    Rule("bullet_line_share", high=0.9),
    Rule("ellipsis_line_share", high=0.3),
)


def verdict(rules: tuple[Rule, ...] = RULES) -> Column:
    """Whether a row's measures are within all bounds."""

    def within(rule: Rule) -> Column:
        value, bounds = F.col(rule.measure), []
        if rule.low is not None:
            bounds.append(value >= rule.low)
        if rule.high is not None:
            bounds.append(value <= rule.high)
        return (F.col("n_words") < rule.min_words) | reduce(Column.__and__, bounds, F.lit(True))

    return reduce(Column.__and__, map(within, rules), F.lit(True))


def _repeated_words(df: DataFrame) -> DataFrame:
    """Add n_repeat_words: words inside windows of five words that occur twice or more.

    Windows are compared by 64-bit hash. Only texts with an equal pair are sorted, so
    the usual text costs one pass; sorting keeps long texts at n log n.
    """
    width = WINDOW
    at = lambda array, i: F.get(F.col(array), i)
    starts = F.slice(F.col("words"), 1, F.greatest(F.size("words") - (width - 1), F.lit(0)))
    window = lambda w, i: F.xxhash64(w, *(at("words", i + k) for k in range(1, width)))
    df = df.withColumn("windows", F.transform(starts, window))
    numbered = F.sort_array(F.transform(F.col("windows"), lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    df = df.withColumn("numbered", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), numbered))
    equal = lambda x, i: F.coalesce(x["h"] == at("numbered", i - 1)["h"], F.lit(False)) | F.coalesce(
        x["h"] == at("numbered", i + 1)["h"], F.lit(False)
    )
    df = df.withColumn("repeats", F.sort_array(F.transform(F.filter("numbered", equal), lambda x: x["i"])))
    covered = F.transform("repeats", lambda p, i: F.least(F.coalesce(at("repeats", i + 1) - p, F.lit(width)), F.lit(width)))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x)
    return df.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long"))).drop("windows", "numbered", "repeats")


def text_measures(documents: DataFrame) -> DataFrame:
    """doc_id with counts and ratios of its whole text; a null text counts as empty.

    Ratios of a text without words or lines are 0. Rows are measured one by one, so
    repeated rows and ids stay as they are.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    df = documents.select("doc_id", text.alias("text"), words(text).alias("words"))
    df = df.withColumn("lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    df = _repeated_words(df)
    long = lambda c: c.cast("long")
    stop_words = F.array(*map(F.lit, STOP_WORDS))
    counts = df.select(
        "doc_id",
        "n_repeat_words",
        long(F.size("words")).alias("n_words"),
        long(F.char_length(F.array_join("words", ""))).alias("word_chars"),
        long(F.char_length("text") - F.char_length(F.translate("text", SYMBOLS, ""))).alias("n_symbols"),
        long(F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.size("lines").alias("n_lines"),
        F.size(F.array_intersect("words", stop_words)).alias("n_stop_words"),
        F.size(F.filter("lines", lambda line: line.rlike(r"^[\x20\x09]*[-*•]"))).alias("n_bullets"),
        F.size(F.filter("lines", lambda line: line.rlike(r"(\.\.\.|…)[\x20\x09-\x0D]*$"))).alias("n_ellipses"),
    )
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return counts.select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        share("word_chars", "n_words").alias("mean_word_chars"),
        share("n_symbols", "n_words").alias("symbols_per_word"),
        "n_stop_words",
        share("n_dup_lines", "n_lines").alias("repeated_line_share"),
        share("n_bullets", "n_lines").alias("bullet_line_share"),
        share("n_ellipses", "n_lines").alias("ellipsis_line_share"),
    )


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each document, whether it fails the basic limits, and whether all rules keep it.

    The basic limits are a minimum number of words and a maximum share of words in
    repeated five-word windows.
    """
    measured = text_measures(read_corpus(spark, tables_dir, "documents"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    counts = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return measured.select(*counts, failed.alias("base_failed"), (~failed & verdict()).alias("kept"))
