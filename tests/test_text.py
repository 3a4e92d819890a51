"""Text jobs checked against a plain-Python tokenizer over distinct posts."""

import math
import re
import statistics
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
import regex

from batchcraft.plans import text as T
from batchcraft.sources.tables import distinct_posts

TOKEN = regex.compile(r"[\p{L}\p{N}]+")


def post_text(body):
    t = re.sub(r"<[^>]*>", " ", body)
    for a, b in [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")]:
        t = t.replace(a, b)
    return unicodedata.normalize("NFC", t).lower()


@pytest.fixture(scope="module")
def docs(odd):
    rows = pq.read_table(f"{odd}/forum_posts.parquet", columns=["post_id", "body"]).to_pylist()
    bodies = {r["post_id"]: r["body"] for r in rows}
    return {p: TOKEN.findall(post_text(b)) for p, b in bodies.items()}


@pytest.fixture(scope="module")
def posts(spark, odd):
    return distinct_posts(spark, odd).cache()


def test_word_counts_and_lengths(posts, docs):
    counts = Counter(t for toks in docs.values() for t in toks)
    assert {r["word"]: r["n"] for r in T.word_count(posts).collect()} == dict(counts)
    lengths = [len(t) for toks in docs.values() for t in toks]
    mean = T.word_length_mean(posts).first()
    assert mean["tokens"] == len(lengths) and mean["mean_length"] == pytest.approx(statistics.fmean(lengths), rel=1e-12)
    assert T.word_length_median(posts).first()["median_length"] == statistics.median(lengths)
    assert T.word_length_stddev(posts).first()["stddev_length"] == pytest.approx(statistics.pstdev(lengths), rel=1e-9)


def test_bigrams_and_cooccurrence(posts, docs):
    bigrams = Counter((a, b) for toks in docs.values() for a, b in zip(toks, toks[1:]))
    got = {(r["first"], r["second"]): r["n"] for r in T.bigram_count(posts).collect()}
    assert got == dict(bigrams)
    pairs = Counter()
    for toks in docs.values():
        for d in (1, 2):
            for a, b in zip(toks, toks[d:]):
                if a != b:
                    pairs[(min(a, b), max(a, b))] += 1
    got = {(r["word_a"], r["word_b"]): r["n"] for r in T.term_cooccurrence(posts, min_count=3).collect()}
    assert got == {k: v for k, v in pairs.items() if v >= 3}


def test_inverted_index_and_tf_idf(posts, docs):
    tf = {p: Counter(toks) for p, toks in docs.items()}
    df = Counter(w for c in tf.values() for w in c)
    index = {r["word"]: r for r in T.inverted_index(posts).collect()}
    assert set(index) == set(df)
    for w, r in index.items():
        assert r["df"] == df[w]
        assert [(x["post_id"], x["tf"]) for x in r["postings"]] == sorted((p, c[w]) for p, c in tf.items() if w in c)
    n = len(docs)
    for r in T.tf_idf(posts).collect():
        assert r["tf_idf"] == pytest.approx(tf[r["post_id"]][r["word"]] * math.log(n / df[r["word"]]), rel=1e-12)


def test_grep_matches_whole_ascii_runs(posts, odd):
    rows = pq.read_table(f"{odd}/forum_posts.parquet", columns=["post_id", "body"]).to_pylist()
    bodies = {r["post_id"]: r["body"] for r in rows}
    want = Counter(
        m for b in bodies.values() for m in re.findall(r"[a-z]+", post_text(b)) if re.search("join|sort|merg", m)
    )
    assert {r["match"]: r["n"] for r in T.grep_count(posts).collect()} == dict(want)


def test_top_terms_per_tag(posts, odd):
    rows = pq.read_table(f"{odd}/forum_posts.parquet", columns=["post_id", "post_type", "tags", "body"]).to_pylist()
    per_tag = defaultdict(Counter)
    for r in {r["post_id"]: r for r in rows}.values():
        if r["post_type"] != "question":
            continue
        toks = [t for t in TOKEN.findall(post_text(r["body"])) if len(t) >= 3]
        for tag in {t.lower() for t in re.findall(r"<([^<>]*)>", r["tags"] or "")}:
            per_tag[tag].update(toks)
    want = {}
    for tag, c in per_tag.items():
        for i, (w, n) in enumerate(sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:10]):
            want[(tag, i + 1)] = (w, n)
    got = {(r["tag"], r["rank"]): (r["word"], r["n"]) for r in T.top_terms_per_tag(posts).collect()}
    assert got == want


def test_near_duplicates_against_all_pairs(spark, sf001):
    from itertools import combinations

    rows = pq.read_table(f"{sf001}/forum_posts.parquet", columns=["post_id", "body"]).to_pylist()
    bodies = {r["post_id"]: r["body"] for r in rows}
    sets = {}
    for p, b in bodies.items():
        toks = TOKEN.findall(post_text(b))
        if len(toks) >= 5:
            sets[p] = {" ".join(toks[i:i + 5]) for i in range(len(toks) - 4)}
    truth = {}
    for a, b in combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.8:
            truth[(a, b)] = j
    got = {(r["post_a"], r["post_b"]): r["jaccard"] for r in T.near_duplicate_posts(distinct_posts(spark, sf001)).collect()}
    assert all(v >= 0.8 for v in got.values())
    for k, v in got.items():
        assert v == pytest.approx(truth[k], rel=1e-12)
    assert {k for k, v in truth.items() if v >= 0.9} <= set(got)
    assert len(set(got) & set(truth)) >= 0.9 * len(truth)


def test_words_are_counted_within_their_post(spark):
    posts = spark.createDataFrame([(1, "<p>b a b</p>"), (2, "a"), (3, ""), (4, None)], "post_id bigint, body string")
    counts = T.term_frequencies(posts)
    assert sorted(tuple(r) for r in counts.collect()) == [(1, "a", 1), (1, "b", 2), (2, "a", 1)]
    # No aggregation that would hold the words of a whole partition.
    assert "Aggregate" not in counts._jdf.queryExecution().executedPlan().toString()


def test_flat_index_and_weights_of_repeated_words(spark):
    posts = spark.createDataFrame([(1, "b a b"), (2, "a")], "post_id bigint, body string")
    index = T.inverted_index_postings(posts)
    assert sorted(tuple(r) for r in index.collect()) == [(1, "a", 1), (1, "b", 2), (2, "a", 1)]
    weights = T.tf_idf(posts)
    assert {(r["post_id"], r["word"]): (r["tf"], r["df"], r["tf_idf"]) for r in weights.collect()} == {
        (1, "a"): (1, 2, 0.0), (1, "b"): (2, 1, pytest.approx(2 * math.log(2))), (2, "a"): (1, 2, 0.0)
    }
    # Neither groups by post and word.
    for table in (index, weights):
        assert "keys=[post_id" not in table._jdf.queryExecution().executedPlan().toString()
