"""Benchmark decontamination: near copies of benchmark items inside documents.

An item of n characters occurs in a document if some region of it is within a budget of
edits, a stated share of n. By the q-gram lemma such a region shares at least
n - q + 1 - q * edits of the item's q-grams, on diagonals (document position minus item
position) that differ by no more than the edits. Shared q-grams are counted in overlapping
bands of diagonals; only regions that reach the bound are aligned.

Upper-case ASCII letters count as lower case and all white space as blanks. Long items are
looked for in overlapping passages, so that a part of them suffices. Items shorter than a
q-gram must occur unchanged, as whole words.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchcraft.llm.corpus import read_corpus

Q = 12
MAX_EDIT_SHARE = 0.05
PASSAGE_CHARS = 400
# Items are searched for in blocks of so many characters, each in one pass over the
# documents, so what executors hold does not grow with the benchmark.
BLOCK_CHARS = 4_000_000
_SLOT_BITS = 22
_MULTIPLIER = 0x9E3779B97F4A7C15

_FOLD = np.arange(128, dtype=np.uint32)
_FOLD[ord("A") : ord("Z") + 1] += 32
_FOLD[9:14] = 32

_SCHEMA = "doc_id bigint, item_id bigint, start bigint, end bigint, edits int"


def folded(text: str) -> np.ndarray:
    """The code points of a text, letters in lower case and white space as blanks."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return _FOLD[np.minimum(points, 127)] + (points - np.minimum(points, 127))


def run_hashes(points: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each run of `length` code points."""
    hashes = np.zeros(max(0, len(points) - length + 1), np.uint64)
    for i in range(length if len(hashes) else 0):
        hashes += np.uint64(pow(_MULTIPLIER, i, 2**64)) * points[i : i + len(hashes)].astype(np.uint64)
    return hashes


def qgrams(points: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of Q code points, from sums over 4 and 8 and 4 more."""
    if len(points) < Q:
        return np.zeros(0, np.uint64)
    power = lambda n: np.uint64(pow(_MULTIPLIER, n, 2**64))
    two = points[:-1] + power(1) * points[1:].astype(np.uint64)
    four = two[:-2] + power(2) * two[2:]
    eight = four[:-4] + power(4) * four[4:]
    grams = eight[: len(points) - Q + 1] + power(8) * four[8:]
    return (grams ^ (grams >> np.uint64(31))) * np.uint64(_MULTIPLIER)


@dataclass
class Passages:
    """An index of benchmark passages by q-gram."""

    items: list[int]
    points: list[np.ndarray]
    grams: np.ndarray  # sorted
    passage: np.ndarray
    position: np.ndarray
    slots: np.ndarray
    short: dict[int, dict[int, list[tuple[int, np.ndarray]]]]  # items without q-grams, by length and hash
    bounds: np.ndarray | None = None  # of q-grams that a match shares, by passage

    def __post_init__(self) -> None:
        self.bounds = np.array([self.bound(i) for i in range(len(self.items))], np.int64)

    def edits(self, passage: int) -> int:
        """The edit budget: small enough for the q-gram bound to be 1 at least."""
        n = len(self.points[passage])
        return max(0, min(int(MAX_EDIT_SHARE * n), (n - Q) // Q))

    def bound(self, passage: int) -> int:
        return max(1, len(self.points[passage]) - Q + 1 - Q * self.edits(passage))


def index_passages(items: list[tuple[int, str]]) -> Passages:
    """Index items by q-gram, and those of fewer than Q characters as a whole; empty ones are left out."""
    ids, points, short = [], [], {}
    for item_id, text in items:
        whole = folded(text.strip())
        if 0 < len(whole) < Q:
            own_hash = int(run_hashes(whole, len(whole))[0])
            short.setdefault(len(whole), {}).setdefault(own_hash, []).append((item_id, whole))
        step = PASSAGE_CHARS // 2
        for start in range(0, max(1, len(whole) - step), step) if len(whole) > PASSAGE_CHARS else (0,):
            part = whole[start : start + PASSAGE_CHARS] if len(whole) > PASSAGE_CHARS else whole
            if len(part) >= Q:
                ids.append(item_id)
                points.append(part)
    grams = [qgrams(p) for p in points] or [np.zeros(0, np.uint64)]
    lengths = [len(g) for g in grams]
    values = np.concatenate(grams)
    order = np.argsort(values, kind="stable")
    slots = np.zeros(1 << _SLOT_BITS, bool)
    slots[values >> np.uint64(64 - _SLOT_BITS)] = True
    passage = np.repeat(np.arange(len(grams)), lengths)
    position = np.concatenate([np.arange(n) for n in lengths])
    return Passages(ids, points, values[order], passage[order], position[order], slots, short)


def banded_distance(passage: np.ndarray, region: np.ndarray, low: int, high: int, limit: int) -> tuple[int, int, int]:
    """The fewest edits that turn the passage into a part of the region, with that part's start and end.

    Cells are limited to diagonals from `low` to `high`. Returns limit + 1 edits if the
    limit is exceeded.
    """
    n, width = len(passage), high - low + 1
    far, steps = n + len(region) + 1, np.arange(width)
    inside = lambda row: (row + low + steps >= 0) & (row + low + steps <= len(region))
    cost = np.where(inside(0), 0, far)
    origin = low + steps
    padded = np.concatenate([np.full(max(0, -low) + 1, -1), region.astype(np.int64), np.full(n + width + 1, -1)])
    shift = max(0, -low) + 1
    for row in range(1, n + 1):
        column = row + low + steps
        diagonal = cost + (padded[np.clip(column - 1 + shift, 0, len(padded) - 1)] != passage[row - 1])
        above = np.append(cost[1:] + 1, far)
        above_origin = np.append(origin[1:], 0)
        take = above < diagonal
        value, start = np.where(take, above, diagonal), np.where(take, above_origin, origin)
        value = np.where(inside(row), value, far)
        # Gaps in the passage run along a row: the best cell to the left, plus the distance.
        reach = value - steps
        best = np.minimum.accumulate(reach)
        source = np.maximum.accumulate(np.where(reach == best, steps, 0))
        cost, origin = best + steps, start[source]
        if cost.min() > limit:
            return limit + 1, 0, 0
    cost = np.where(inside(n), cost, far)
    at = int(cost.argmin())
    return int(cost[at]), int(origin[at]), n + low + at


def _exact_place(points: np.ndarray, passage: np.ndarray, diagonals: np.ndarray) -> int | None:
    """Where the passage stands unchanged on the most frequent diagonal, if it does."""
    values, counts = np.unique(diagonals, return_counts=True)
    start = int(values[counts.argmax()])
    return start if start >= 0 and np.array_equal(points[start : start + len(passage)], passage) else None


def _short_items(text: str, points: np.ndarray, index: Passages) -> list[tuple[int, int, int, int]]:
    """Where items without q-grams stand in a text, not as a part of a longer word or number."""
    found = []
    for length, items in index.short.items():
        hashes = run_hashes(points, length)
        for start in np.flatnonzero(np.isin(hashes, np.array(list(items), np.uint64))).tolist():
            end = start + length
            joined = text[start - 1 : start + 1].isalnum() if start else False
            if joined or (end < len(text) and text[end - 1 : end + 1].isalnum()):
                continue
            found += [(item_id, start, end, 0) for item_id, item in items[int(hashes[start])] if np.array_equal(points[start:end], item)]
    return found


def find_passages(text: str, index: Passages) -> list[tuple[int, int, int, int]]:
    """(item id, start, end, edits) of the items found in a text, the best region for each place."""
    points = folded(text)
    return sorted(_long_items(points, index) + _short_items(text, points, index))


def _long_items(points: np.ndarray, index: Passages) -> list[tuple[int, int, int, int]]:
    grams = qgrams(points)
    at = np.flatnonzero(index.slots[grams >> np.uint64(64 - _SLOT_BITS)])
    first = np.searchsorted(index.grams, grams[at], side="left")
    counts = np.searchsorted(index.grams, grams[at], side="right") - first
    if not counts.any():
        return []
    entries = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    places, passages, positions = np.repeat(at, counts), index.passage[entries], index.position[entries]
    found = []
    for passage in np.flatnonzero(np.bincount(passages, minlength=len(index.items)) >= index.bounds):
        own = passages == passage
        edits, bound = index.edits(passage), index.bounds[passage]
        diagonals, own_positions = places[own] - positions[own], positions[own]
        # A match's diagonals span at most 2 * edits + 1, so one of two overlapping bands holds them all.
        step = 2 * edits + 1
        regions = []
        for offset in (0, 1):
            bands = diagonals // step + offset
            pairs = np.unique(np.stack([bands, own_positions], 1), axis=0)
            regions.append(pairs)
        pairs = np.unique(np.concatenate(regions), axis=0)
        bands, shared = np.unique(pairs[:, 0], return_counts=True)
        for band in bands[shared >= bound].tolist():
            exact = _exact_place(points, index.points[passage], diagonals[(diagonals // step == band) | (diagonals // step + 1 == band)])
            if exact is not None:
                found.append((0, index.items[passage], exact, exact + len(index.points[passage])))
                continue
            low, high = (band - 1) * step - edits, (band + 1) * step + edits
            start = max(0, low)
            region = points[start : max(0, high) + len(index.points[passage])]
            cost, a, b = banded_distance(index.points[passage], region, low - start, high - start, edits)
            if cost <= edits:
                found.append((cost, index.items[passage], start + a, start + b))
    kept: list[tuple[int, int, int, int]] = []
    for cost, item, start, end in sorted(found):
        if not any(item == i and start < e and s < end for i, s, e, _ in kept):
            kept.append((item, start, end, cost))
    return kept


def _item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    block, held = [], 0
    for row in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        block.append((row.item_id, row.text))
        held += len(row.text)
        if held >= BLOCK_CHARS:
            yield block
            block, held = [], 0
    yield block


def contaminated_regions(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, start, end, edits): where documents contain benchmark items.

    Positions count code points. Documents without a match have no row; null and empty
    texts never match; repeated rows give repeated results.
    """
    spark = documents.sparkSession
    found = None
    for items in _item_blocks(benchmark):
        index = spark.sparkContext.broadcast(index_passages(items))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = []
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                    rows += [(doc_id, *match) for match in find_passages(text.as_py() or "", index.value)]
                if rows:
                    types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32())
                    columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "start", "end", "edits"])

        part = documents.select("doc_id", "text").mapInArrow(search, _SCHEMA)
        found = part if found is None else found.unionByName(part)
    return found


def _is_clean(index: Broadcast) -> Callable[[str], Column]:
    def leaks(text: str) -> bool:
        whole = len(text.strip())
        return any(end - start >= min(Q, whole) for _, start, end, _ in find_passages(text, index.value))

    def clean(texts: pa.Array) -> pa.Array:
        return pa.array([not leaks(text.as_py() or "") for text in texts], pa.bool_())

    return F.arrow_udf(clean, "boolean")


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item is found, with all their columns.

    An item of fewer than Q characters, such as a name, stands in many clean texts: it counts
    only where it is the whole text. Null and empty texts are kept, and so are repeated rows.
    """
    for items in _item_blocks(benchmark):
        index = documents.sparkSession.sparkContext.broadcast(index_passages(items))

        documents = documents.filter(_is_clean(index)("text"))
    return documents


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every occurrence of a benchmark item in the documents."""
    return contaminated_regions(read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "benchmark"))
