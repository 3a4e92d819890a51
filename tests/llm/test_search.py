"""Ranked search on small rows made up for the tests, and against the same ranking in SQL."""

import glob
import math
import os
import re
from collections import Counter

import duckdb
import pytest

from batchcraft.llm import search

ITEMS = "item_id bigint, text string"
DOCUMENTS = "doc_id bigint, text string, item_id bigint, score int, term string"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(items, documents, top):
    counts = [(i, Counter(terms(t))) for i, t in documents]
    total, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(term for _, c in counts for term in c)
    wanted = {}
    for item, text in dict.fromkeys(items):
        wanted.setdefault(item, Counter()).update(terms(text))
    found = []
    for item, own in wanted.items():
        scores = []
        for doc_id, c in counts:
            m = 25 + 75 * c.total() * total // max(length, 1)
            weight = lambda t: math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1)))
            score = sum(q * weight(t) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, q in own.items() if c[t])
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        found += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return sorted(found, key=str)


ODD_DOCUMENTS = [
    (1, "Red fox, red hen."), (2, "red FOX red hen"), (3, None), (4, ""), (5, "...\n"), (6, "Éclair éclair x2 fox"),
    (7, "hen " * 500 + "owl"), (7, "hen " * 500 + "owl"), (None, "red fox"), (8, "owl\x00owl\x7fOwl"), *((i, "fox owl") for i in range(20, 60)),
]
ODD_ITEMS = [(1, "The red fox? Red!"), (1, "The red fox? Red!"), (2, "owl"), (3, None), (4, ""), (5, "éclair Éclair"), (6, "nothing"), (7, "hen"), (7, "red"), (None, "hen")]


@pytest.mark.parametrize("index_items", [2, search.INDEX_ITEMS])
@pytest.mark.parametrize("cells", [30, search.CELLS])
def test_odd_rows_equal_brute_force(spark, monkeypatch, index_items, cells):
    monkeypatch.setattr(search, "INDEX_ITEMS", index_items)
    monkeypatch.setattr(search, "CELLS", cells)
    documents = spark.createDataFrame([(i, t, 9, 9, "red") for i, t in ODD_DOCUMENTS], DOCUMENTS).repartition(3)
    found = search.ranked_documents(spark.createDataFrame(ODD_ITEMS, ITEMS), documents, top=4).collect()
    assert sorted(map(tuple, found), key=str) == brute_force(ODD_ITEMS, ODD_DOCUMENTS, 4)


def test_empty_tables(spark):
    items, documents = spark.createDataFrame(ODD_ITEMS, ITEMS), spark.createDataFrame([(1, "red", 1, 1, "")], DOCUMENTS)
    assert search.ranked_documents(items, documents.limit(0)).collect() == []
    none = search.ranked_documents(items.limit(0), documents)
    assert none.collect() == [] and none.columns == ["item_id", "rank", "doc_id", "score"]


def test_benchmark_search_equals_sql(spark, sf001):
    con = duckdb.connect()
    for path in glob.glob(f"{sf001}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM '{path}'")
    expected = con.execute(search.RANKED_DOCUMENTS_SQL).fetchall()
    assert sorted(map(tuple, search.benchmark_search(spark, sf001).collect())) == sorted(expected)
