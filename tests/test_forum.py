"""Forum jobs checked against plain-Python versions over distinct posts."""

import itertools
import re
import statistics
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from batchcraft.plans import forum as FO
from batchcraft.sources.tables import distinct_posts, read_table


@pytest.fixture(scope="module")
def raw_posts(sf001):
    return {r["post_id"]: r for r in pq.read_table(f"{sf001}/forum_posts.parquet").to_pylist()}


def tags_of(r):
    return sorted({t.lower() for t in re.findall(r"<([^<>]*)>", r["tags"] or "")})


def questions(raw_posts):
    return [r for r in raw_posts.values() if r["post_type"] == "question"]


def test_shared_tag_pairs_brute_force(spark, sf001, raw_posts):
    qs = [(r["post_id"], set(tags_of(r))) for r in questions(raw_posts)]
    want = set()
    for (a, ta), (b, tb) in itertools.combinations(sorted(qs), 2):
        if len(ta & tb) >= 3:
            want.add((a, b, len(ta & tb)))
    got = FO.shared_tag_question_pairs(distinct_posts(spark, sf001), min_shared=3).collect()
    assert {(r["post_a"], r["post_b"], r["shared"]) for r in got} == want
    assert len(got) == len(want)


def test_bloom_filter_bounds(spark, sf001, raw_posts):
    acc = pq.read_table(f"{sf001}/accounts.parquet").to_pylist()
    high = {a["account_id"] for a in acc if a["reputation"] >= 1000}
    got = {r["post_id"] for r in FO.reputation_bloom_filter(distinct_posts(spark, sf001), read_table(spark, sf001, "accounts")).collect()}
    truly = {p for p, r in raw_posts.items() if r["owner_id"] in high}
    assert truly <= got
    negatives = [p for p, r in raw_posts.items() if p not in truly]
    assert len(got - truly) <= 0.01 * len(negatives)
    assert all(raw_posts[p]["owner_id"] is not None for p in got)


def test_answer_time_median_exact(spark, sf001, raw_posts):
    first = {}
    for r in raw_posts.values():
        if r["post_type"] == "answer" and r["parent_id"] is not None:
            first[r["parent_id"]] = min(first.get(r["parent_id"], r["created_at"]), r["created_at"])
    waits = defaultdict(list)
    for q in questions(raw_posts):
        if q["post_id"] in first:
            w = (first[q["post_id"]] - q["created_at"]).total_seconds() / 3600
            for t in tags_of(q):
                waits[t].append(w)
    got = {r["tag"]: r for r in FO.answer_time_by_tag(distinct_posts(spark, sf001)).collect()}
    assert set(got) == set(waits)
    for t, ws in waits.items():
        assert got[t]["answered"] == len(ws)
        assert got[t]["median_wait_h"] == pytest.approx(statistics.median(ws), rel=1e-9)
        if len(ws) > 1:
            assert got[t]["stddev_wait_h"] == pytest.approx(statistics.stdev(ws), rel=1e-6)


def test_exact_median_with_a_hot_group(spark):
    from batchcraft.operators.quantiles import exact_median

    rows = [("hot", float(i % 997)) for i in range(20000)] + [("cold", 1.0), ("cold", 4.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r["k"]: r["median"] for r in exact_median(df, ["k"], "v", accuracy=100).collect()}
    assert got["hot"] == statistics.median([v for k, v in rows if k == "hot"])
    assert got["cold"] == 2.5


def test_tag_counts_and_threads(spark, sf001, raw_posts):
    posts = distinct_posts(spark, sf001)
    counts = defaultdict(int)
    for q in questions(raw_posts):
        for t in tags_of(q):
            counts[t] += 1
    got = {r["tag"]: r["questions"] for r in FO.tag_counts(posts).collect()}
    assert got == dict(counts)
    threads = {r["post_id"]: r for r in FO.question_threads(posts).collect()}
    assert set(threads) == {q["post_id"] for q in questions(raw_posts)}
    for q_id, t in threads.items():
        ans = sorted((r["created_at"], r["post_id"]) for r in raw_posts.values()
                     if r["post_type"] == "answer" and r["parent_id"] == q_id)
        assert [(a["created_at"], a["post_id"]) for a in t["answers"]] == ans
        acc = raw_posts[q_id]["accepted_answer_id"]
        assert [a["accepted"] for a in t["answers"]] == [a["post_id"] == acc for a in t["answers"]]


def test_sample_is_repeatable_across_partitionings(spark, sf001):
    posts = distinct_posts(spark, sf001)
    a = {r["post_id"] for r in FO.random_sample_posts(posts, 0.2, seed=5).collect()}
    b = {r["post_id"] for r in FO.random_sample_posts(posts.repartition(7), 0.2, seed=5).collect()}
    n = posts.count()
    assert a == b
    assert abs(len(a) - 0.2 * n) <= 4 * (n * 0.2 * 0.8) ** 0.5


def test_total_order_positions(spark, sf001, tmp_path, raw_posts):
    out = FO.posts_total_order_sort(spark, distinct_posts(spark, sf001).repartition(5), str(tmp_path / "sorted"))
    got = [(r["position"], r["post_id"]) for r in out.collect()]
    want = sorted(raw_posts.values(), key=lambda r: (-r["score"], r["created_at"], r["post_id"]))
    assert sorted(got) == [(i, r["post_id"]) for i, r in enumerate(want)]
    files = spark.read.parquet(str(tmp_path / "sorted")).select(
        "position", F.col("_metadata.file_name").alias("f"), F.col("_metadata.row_index").alias("i")
    ).collect()
    in_file_order = [r["position"] for r in sorted(files, key=lambda r: (r["f"], r["i"]))]
    assert in_file_order == sorted(in_file_order)


def test_tag_folders_round_trip(spark, tmp_path):
    # Made-up questions whose tags are awkward folder names.
    rows = [
        (1, "question", None, None, None, None, None, 1, 1, "t", "<a/b><C%><2024-01-01><x y><><_old>", "b", None),
        (2, "question", None, None, None, None, None, 1, 1, "t", None, "b", None),
    ]
    df = spark.createDataFrame(rows, FO.SCHEMAS["forum_posts"])
    out = str(tmp_path / "tags")
    got = {r["tag"]: r["written"] for r in FO.posts_by_tag_folders(spark, df, out).collect()}
    assert got == {"a/b": 1, "c%": 1, "2024-01-01": 1, "x y": 1, "_old": 1, "_none": 1}
