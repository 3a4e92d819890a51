"""Ranked lexical search turned around: the documents pass by an index of the queries.

The queries (items) are few and the documents are many, so the inverted index is built over the
items' terms and sent to every executor. Each task streams its documents' term counts through
it and keeps a bounded heap of the best documents for each item; Spark merges the heaps. Texts
are never shuffled. More items than one index may hold are dealt into several, one pass each.

Documents score by a saturating term frequency, damped by their length against the mean, and
by the rarity of the terms, in whole numbers so that results do not depend on the order of work.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchcraft.llm.corpus import read_corpus
from batchcraft.llm.shingles import hashed_words

TOP = 10
INDEX_CHARS = 1_000_000
INDEX_ITEMS = 5_000
CELLS = 1 << 21  # scores of documents for items that are held at once
MERGERS = 64  # groups of tasks whose heaps are merged first

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
NOT_TERM = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])

# The same ranking in DuckDB's SQL, over the tables documents and benchmark.
RANKED_DOCUMENTS_SQL = r"""
WITH terms AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM documents),
item_terms AS (
  SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM benchmark),
counts AS (SELECT doc_id, term, count(*) AS tf FROM terms GROUP BY ALL),
lengths AS (SELECT doc_id, sum(tf)::BIGINT AS n FROM counts GROUP BY ALL),
totals AS (SELECT count(*) AS docs, sum(n)::BIGINT AS length FROM lengths),
weights AS (
  SELECT term, floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM counts, totals GROUP BY term),
damped AS (SELECT doc_id, 100 - 75 + (75 * n * docs) // length AS m FROM lengths, totals),
scores AS (
  SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * m)))::BIGINT AS score
  FROM item_terms JOIN counts USING (term) JOIN weights USING (term) JOIN damped USING (doc_id) GROUP BY ALL),
ranked AS (SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score FROM scores WHERE score > 0)
SELECT * FROM ranked WHERE rank <= 10
"""


class ItemIndex(NamedTuple):
    """Inverted index: the items of term i are items[starts[i]:starts[i + 1]], with the term's count in each."""

    terms: np.ndarray  # sorted 64-bit hashes
    starts: np.ndarray
    items: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: list[str | None]) -> ItemIndex:
        owners, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for first, found, limits in hashed_words(pa.array(texts, pa.string()), NOT_TERM):
            owners.append(np.repeat(np.arange(first, first + len(limits) - 1), np.diff(limits)))
            hashes.append(found)
        terms, place = np.unique(np.concatenate(hashes), return_inverse=True)
        width = max(1, len(texts))
        entries, counts = np.unique(place * width + np.concatenate(owners), return_counts=True)
        return cls(terms, np.searchsorted(entries, np.arange(len(terms) + 1) * width), entries % width, counts)


class TermCounts(NamedTuple):
    """Which of the index's terms a block of documents has: (row, term, tf), and each row's number of all its terms."""

    first: int
    lengths: np.ndarray
    rows: np.ndarray
    terms: np.ndarray
    tf: np.ndarray


def term_counts(texts: pa.Array, terms: np.ndarray) -> Iterator[TermCounts]:
    for first, hashes, limits in hashed_words(texts, NOT_TERM):
        lengths = np.diff(limits)
        place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
        known = terms[place] == hashes
        rows = np.repeat(np.arange(len(lengths)), lengths)[known]
        pairs, tf = np.unique(rows * len(terms) + place[known], return_counts=True)
        yield TermCounts(first, lengths, pairs // len(terms), pairs % len(terms), tf)


def corpus_counts(documents: DataFrame, terms: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with terms, the number of all their terms, and in how many documents each of `terms` is."""
    shared = documents.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        totals = np.zeros(len(own) + 2, np.int64)
        for batch in batches:
            for found in term_counts(batch["text"], own):
                totals[:2] += np.count_nonzero(found.lengths), found.lengths.sum()
                totals[2:] += np.bincount(found.terms, minlength=len(own))
        some = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(totals[some])], ["place", "n"])

    counted = documents.select("text").mapInArrow(count, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n"))
    totals = np.zeros(len(terms) + 2, np.int64)
    for place, n in counted.collect():  # a row for each term of the index at most
        totals[place] = n
    return int(totals[0]), int(totals[1]), totals[2:]


def term_weights(documents: int, frequencies: np.ndarray) -> np.ndarray:
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in frequencies.tolist()], np.int64)


def block_scores(found: TermCounts, index: ItemIndex, weights: np.ndarray, damping: np.ndarray, items: int) -> Iterator[tuple[int, np.ndarray]]:
    """(first row, scores by row and item), for as many rows at once as CELLS allows."""
    gains = weights[found.terms] * (1_000_000_000 * found.tf // (1000 * found.tf + 8 * damping[found.rows]))
    step = max(1, CELLS // items)
    for low in range(0, len(found.lengths), step):
        part = slice(*np.searchsorted(found.rows, [low, low + step]))
        terms = found.terms[part]
        fan = index.starts[terms + 1] - index.starts[terms]
        # Every (row, term) meets the postings of its term.
        postings = np.arange(fan.sum()) + np.repeat(index.starts[terms] - (np.cumsum(fan) - fan), fan)
        scores = np.zeros((min(step, len(found.lengths) - low), items), np.int64)
        np.add.at(scores, (np.repeat(found.rows[part] - low, fan), index.items[postings]), np.repeat(gains[part], fan) * index.counts[postings])
        yield low, scores


def best_documents(documents: DataFrame, index: ItemIndex, items: int, top: int) -> DataFrame:
    """(item, doc_id, score) of each task's best documents for each item, `top` at most."""
    total, length, frequencies = corpus_counts(documents, index.terms)
    shared = documents.sparkSession.sparkContext.broadcast((index, term_weights(total, frequencies)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, weights = shared.value
        heaps: list[list[tuple[int, int]]] = [[] for _ in range(items)]  # (score, -doc_id), the worst first
        # The worst entry of each full heap: what scores less, or the same with a higher id, cannot enter.
        least, last = np.ones(items, np.int64), np.full(items, np.iinfo(np.int64).max)
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for found in term_counts(batch["text"], own.terms):
                damping = np.array([25 + 75 * n * total // max(length, 1) for n in found.lengths.tolist()], np.int64)
                for low, scores in block_scores(found, own, weights, damping, items):
                    rows, columns = np.nonzero(scores >= least)
                    gained, doc_ids = scores[rows, columns], ids[found.first + low + rows]
                    enter = (gained > least[columns]) | (doc_ids <= last[columns])
                    for item, score, doc_id in zip(*(x[enter].tolist() for x in (columns, gained, doc_ids)), strict=True):
                        entry, heap = (score, -doc_id), heaps[item]
                        if len(heap) < top:
                            heapq.heappush(heap, entry)
                        elif entry > heap[0]:
                            heapq.heapreplace(heap, entry)
                        if len(heap) == top:
                            least[item], last[item] = heap[0][0], -heap[0][1]
        best = [(item, -doc_id, score) for item, heap in enumerate(heaps) for score, doc_id in heap]
        if best:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*best, strict=True)], ["item", "doc_id", "score"])

    texts = documents.filter("doc_id is not null").select(F.col("doc_id").cast("bigint"), "text")
    return texts.mapInArrow(search, "item bigint, doc_id bigint, score bigint")


def _ranked(found: DataFrame, top: int, *keys: str) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= top)


def ranked_documents(items: DataFrame, documents: DataFrame, top: int = TOP) -> DataFrame:
    """(item_id, rank, doc_id, score): the `top` documents with the highest scores above 0 for each item.

    Equal scores rank by ascending doc_id. Items and documents without terms have no rows.
    Rows of `items` with one id are one item with the terms of all its different texts.
    Repeated documents count and rank as often as they occur; those without an id count but do not rank.
    Terms are compared by 64-bit hashes.
    """
    texts = items.select("item_id", "text").distinct()
    size = texts.agg(F.sum(F.char_length("text")), F.count(F.lit(1))).first()
    parts = max(1, math.ceil((size[0] or 0) / INDEX_CHARS), math.ceil(size[1] / INDEX_ITEMS))
    found = []
    for part in range(parts):
        own = texts.filter(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part)
        joined = own.groupBy("item_id").agg(F.array_join(F.array_sort(F.collect_list("text")), "\n").alias("text")).collect()
        index = ItemIndex.of([row.text for row in joined])
        if not len(index.terms):
            continue
        best = best_documents(documents, index, len(joined), top).withColumn("merger", F.pmod(F.spark_partition_id(), F.lit(MERGERS)))
        names = documents.sparkSession.createDataFrame([(i, row.item_id) for i, row in enumerate(joined)], f"item bigint, item_id {items.schema['item_id'].dataType.simpleString()}")
        merged = _ranked(_ranked(best, top, "item", "merger"), top, "item")
        found.append(merged.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    if not found:
        return items.select("item_id", F.lit(1).alias("rank"), F.lit(0).cast("bigint").alias("doc_id"), F.lit(0).cast("bigint").alias("score")).limit(0)
    return reduce(DataFrame.unionByName, found)


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return ranked_documents(read_corpus(spark, tables_dir, "benchmark"), read_corpus(spark, tables_dir, "documents"))
