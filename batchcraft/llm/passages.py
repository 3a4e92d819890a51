"""Repeated passages: fuzzy matches between documents by chaining shared word runs.

Seeds are runs of SEED_WORDS words whose hash is the lowest among their neighbors, so any two
copies of a passage of SEED_WORDS + WINDOW - 1 words share one. Each seed is joined with the
first document that has it, which keeps the matches of a passage in proportion to its copies,
and with the first that also has the same MIN_WORDS words from there on. So a passage of
MIN_WORDS + WINDOW - 1 equal words is found in every copy, however many texts have parts of it.
Copies with edits closer than that meet by neighboring seeds: a document is joined by all its
seeds with every document that is the first to have two of its seeds in a row.
The seeds that a document shares with another one are chained: a chain rises in both texts,
earns a point per word covered and pays for gaps. Only the few matches within reach of a
gap are looked at to find the best chain to extend. The words between the seeds of a chain
are aligned by their hashes, and regions that agree in enough words are reported. A chain
that agrees in too few is split at its weakest gaps until its parts do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchcraft.llm.corpus import checkpointed, read_corpus
from batchcraft.llm.shingles import hashed_words, mix, windows

SEED_WORDS = 8
WINDOW = 16
MIN_WORDS = 36
MAX_GAP = 40  # words between two seeds of a chain
GAP_COST = 0.2  # per word by which the gaps in the two texts differ, or that no seed covers
MIN_AGREEMENT = 0.8
FILTER_SLOTS = 1 << 26  # bits of the filter of shared seeds


def _passage_hashes(runs: np.ndarray, at: np.ndarray) -> pa.Array:
    """A hash of the MIN_WORDS words from each position on, made of the runs that cover them."""
    last = MIN_WORDS - SEED_WORDS
    inside = at + last < len(runs)
    total = np.zeros(len(at), np.uint64)
    for step in [*range(0, last, SEED_WORDS), last]:
        total = mix(total + runs[np.minimum(at + step, len(runs) - 1)])
    return pa.array(total.view(np.int64), mask=~inside)


def _slot(seed: Column) -> Column:
    return F.pmod(seed, F.lit(FILTER_SLOTS))


def _bit_filter(seeds_: DataFrame) -> np.ndarray:
    """A bit for each hash value of the seeds: eight megabytes, whatever their number."""
    slot = _slot(F.col("seed")) + 1
    built = seeds_.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    bits = np.zeros(FILTER_SLOTS // 8, np.uint8)
    for row in built.toLocalIterator():
        part = np.frombuffer(row.bits, np.uint8)
        bits[(row.bucket - 1) * len(part) : row.bucket * len(part)] = part
    return bits


def seeds(documents: DataFrame, shared: Broadcast | None = None) -> DataFrame:
    """(doc_id, seed, at, pair, passage): sampled word runs with their position.

    `pair` is a hash of the run and the next sampled one, null for a text's last.
    `passage` is a hash of the MIN_WORDS words from the run's first on, null near a text's end.
    A filter of `shared` seeds drops most of those that no other text has, before they are shuffled.
    Without one, each text has its distinct seeds where they come first, and no `pair` or `passage`.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, limits in hashed_words(batch["text"]):
                ids, found, places, pairs, passages = [], [], [], [], []
                for row, (start, stop) in enumerate(zip(limits[:-1].tolist(), limits[1:].tolist(), strict=True)):
                    runs = windows(hashes[start:stop], SEED_WORDS)
                    if not len(runs):
                        continue
                    width = min(WINDOW, len(runs))
                    lowest = np.lib.stride_tricks.sliding_window_view(runs, width).argmin(1) + np.arange(len(runs) - width + 1)
                    at = np.unique(lowest)
                    if shared is None:
                        at = at[np.unique(runs[at], return_index=True)[1]]
                        ids.append(np.full(len(at), row + first))
                        found.append(runs[at])
                        places.append(at)
                        pairs.append(pa.nulls(len(at), pa.int64()))
                        passages.append(pairs[-1])
                        continue
                    following = np.append(runs[at[1:]], np.uint64(0))
                    neighbors, last = mix(mix(runs[at]) + following).view(np.int64), np.arange(len(at)) == len(at) - 1
                    slots = (runs[at] % np.uint64(FILTER_SLOTS)).astype(np.int64)
                    kept = (shared.value[slots >> 3] >> (slots & 7) & 1).astype(bool)
                    if not kept.any():
                        continue
                    at, neighbors, last = at[kept], neighbors[kept], last[kept]
                    ids.append(np.full(len(at), row + first))
                    found.append(runs[at])
                    places.append(at)
                    pairs.append(pa.array(neighbors, mask=last))
                    passages.append(_passage_hashes(runs, at))
                if ids:
                    columns = [
                        batch["doc_id"].take(pa.array(np.concatenate(ids))).cast(pa.int64()),
                        pa.array(np.concatenate(found).view(np.int64)),
                        pa.array(np.concatenate(places).astype(np.int32)),
                        pa.concat_arrays(pairs),
                        pa.concat_arrays(passages),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "seed", "at", "pair", "passage"])

    texts = documents.filter("doc_id is not null").select("doc_id", "text")
    return texts.mapInArrow(rows, "doc_id bigint, seed bigint, at int, pair bigint, passage bigint")


def word_bytes(documents: DataFrame) -> DataFrame:
    """(doc_id, texts): texts as one-byte hashes of their words, by which matches are aligned.

    Repeated rows count once, so an id has several texts only if they differ.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, limits in hashed_words(batch["text"]):
                codes = (hashes >> np.uint64(56)).astype(np.uint8).tobytes()
                texts = [codes[start:stop] for start, stop in zip(limits[:-1].tolist(), limits[1:].tolist(), strict=True)]
                ids = batch["doc_id"].slice(first, len(texts)).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([ids, pa.array(texts, pa.binary())], ["doc_id", "words"])

    texts = documents.filter("doc_id is not null").select("doc_id", "text").mapInArrow(rows, "doc_id bigint, words binary")
    return texts.groupBy("doc_id").agg(F.collect_set("words").alias("texts"))


def chains(matches: list[tuple[int, int]]) -> list[list[int]]:
    """Disjoint chains of matches (position here, position there), the best first.

    Indexes refer to the sorted matches. A match extends the best chain that ends before it
    in both texts and within MAX_GAP words, unless the gap costs more than the chain is worth.
    """
    reach = MAX_GAP + SEED_WORDS
    scores, previous = [float(SEED_WORDS)] * len(matches), [-1] * len(matches)
    near = 0  # the first match that is not too far behind
    for i, (here, there) in enumerate(matches):
        while here - matches[near][0] > reach:
            near += 1
        for j in range(near, i):
            gaps = here - matches[j][0], there - matches[j][1]
            if gaps[0] > 0 and 0 < gaps[1] <= reach:
                covered = min(SEED_WORDS, *gaps)
                score = scores[j] + covered - GAP_COST * (sum(gaps) / 2 - covered + abs(gaps[0] - gaps[1]))
                if score > scores[i]:
                    scores[i], previous[i] = score, j
    used, found = set(), []
    for i in sorted(range(len(matches)), key=lambda i: -scores[i]):
        chain = []
        while i >= 0 and i not in used:
            used.add(i)
            chain.append(i)
            i = previous[i]
        if chain:
            found.append(chain[::-1])
    return found


def _agreeing(a: bytes, b: bytes) -> int:
    """Length of the longest common subsequence of two short word sequences.

    A row of the usual table is kept as the bits of one number: those that are 0 mark where it rises.
    """
    if a == b:
        return len(a)
    places: dict[int, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    row = every = (1 << len(a)) - 1
    for word in b:
        equal = row & places.get(word, 0)
        row = (row + equal | row - equal) & every
    return len(a) - row.bit_count()


def _equal_start(a: bytes, b: bytes) -> int:
    """Number of words before the first one that differs."""
    n = min(len(a), len(b))
    return n if a[:n] == b[:n] else next(i for i in range(n) if a[i] != b[i])


def _words_between(seed: tuple[int, bytes], following: tuple[int, bytes]) -> bytes:
    """Words from the end of one seed to the start of the next, from what both have around them."""
    (at, words), (next_at, next_words) = seed, following
    length = max(0, next_at - at - SEED_WORDS)
    after = words[min(WINDOW, at) :][:length]
    before = next_words[: min(WINDOW, next_at)]
    missing = min(length - len(after), len(before))
    return after + before[len(before) - missing :]


def aligned_regions(
    here: list[tuple[int, bytes]], there: list[tuple[int, bytes]], equal: list[int]
) -> list[tuple[int, int, int, int, float]]:
    """(start, end, other start, other end, agreement) in words, from matched seeds of two texts.

    `equal` is the number of words known to be equal from each seed's first on.
    """
    order = sorted(range(len(here)), key=lambda i: (here[i][0], there[i][0]))
    matches = [(here[i][0], there[i][0]) for i in order]
    found = []
    for whole in chains(matches):
        agreed, differing = [], []  # words from each seed's first to the next one's
        for i, j in zip(whole, whole[1:], strict=False):
            gaps = matches[j][0] - matches[i][0], matches[j][1] - matches[i][1]
            parts = [_words_between(side[order[i]], side[order[j]]) for side in (here, there)]
            # A seed's words are equal; of the words up to the next one, those that align agree.
            agreed.append(min(SEED_WORDS, *gaps) + (_agreeing(*parts) if len(parts[0]) and len(parts[1]) else 0))
            differing.append(max(gaps) - agreed[-1])
        waiting = [(0, len(whole))]
        while waiting:
            first, stop = waiting.pop()
            chain = whole[first:stop]
            (a, c), (b, d) = matches[chain[0]], matches[chain[-1]]
            start, end, other, other_end = a, b + SEED_WORDS, c, d + SEED_WORDS
            # Beyond the outer seeds, words are compared as long as they agree.
            left = [side[order[chain[0]]][1][: min(WINDOW, side[order[chain[0]]][0])][::-1] for side in (here, there)]
            right = [side[order[chain[-1]]][1][min(WINDOW, side[order[chain[-1]]][0]) :] for side in (here, there)]
            reach = [_equal_start(*left), _equal_start(*right)]
            reach[1] = max(reach[1], max(matches[i][0] + equal[order[i]] for i in chain) - end)
            start, other, end, other_end = start - reach[0], other - reach[0], end + reach[1], other_end + reach[1]
            agreement = min(1.0, (sum(reach) + SEED_WORDS + sum(agreed[first : stop - 1])) / max(end - start, other_end - other))
            if agreement < MIN_AGREEMENT and len(chain) > 1:
                # The parts on both sides of the gap with the most differing words may still agree.
                cut = max(range(first, stop - 1), key=differing.__getitem__) + 1
                waiting += [(cut, stop), (first, cut)]
            elif end - start >= MIN_WORDS and agreement >= MIN_AGREEMENT:
                found.append((start, end, other, other_end, agreement))
    return found


def _link(other: Column, at: Column, equal: Column) -> Column:
    """The other document of a match, the seed's position there, and the number of words known to be equal."""
    return F.struct(other.alias("doc_id"), at.alias("at"), equal.alias("equal"))


def _by_first(rows: DataFrame) -> DataFrame:
    """(doc_id, at, link): seeds linked with the first document that has them, and the first that has the longer run."""
    longer = rows.filter("passage is not null").groupBy("seed", "passage").agg(F.min(F.struct("doc_id", "at")).alias("same"))
    later = rows.filter("doc_id > first.doc_id").select("doc_id", "seed", "at", "passage", "first")
    later = later.join(longer, ["seed", "passage"], "left")
    seed = _link(F.col("first.doc_id"), F.col("first.at"), F.lit(SEED_WORDS))
    run = _link(F.col("same.doc_id"), F.col("same.at"), F.lit(MIN_WORDS))
    links = F.when(F.col("same").isNull(), F.array(seed)).when(F.expr("same = first"), F.array(run)).otherwise(F.array(seed, run))
    return later.select("doc_id", "at", F.explode(links).alias("link")).filter("link.doc_id < doc_id")


def _by_neighbors(rows: DataFrame) -> DataFrame:
    """(doc_id, at, link): seeds linked with the documents that are the first to have two neighboring seeds of their document.

    `rows` are seeds with the `first` document that has each. Seeds that meet the same
    document there are left out.
    """
    pairs = rows.filter("pair is not null").groupBy("pair").agg(F.min("doc_id").alias("met"), F.max("doc_id").alias("last"))
    met = rows.select("doc_id", "pair").join(pairs.filter("met < last"), "pair").filter("met < doc_id").select("doc_id", "met").distinct()
    places = rows.groupBy("seed", F.col("doc_id").alias("met")).agg(F.min(F.struct("at", "passage")).alias("place"))
    own = rows.select("doc_id", "seed", "at", "passage", F.col("first.doc_id").alias("first_id"))
    others = own.join(met, "doc_id").filter("met > first_id").drop("first_id").join(places, ["seed", "met"])
    equal = F.when(F.col("passage") == F.col("place.passage"), MIN_WORDS).otherwise(SEED_WORDS)
    return others.select("doc_id", "at", _link(F.col("met"), F.col("place.at"), equal).alias("link"))


def _with_cuts(seeds_: DataFrame, at: str, cut: str) -> DataFrame:
    """Matched seeds with their words in one of the `texts`, and the WINDOW words before and after them."""

    def with_cut(seed: Column, text: Column) -> Column:
        before = F.least(seed[at], F.lit(WINDOW))
        return seed.withField(cut, F.substring(text, seed[at] - before + 1, before + SEED_WORDS + WINDOW))

    found = F.flatten(F.transform("texts", lambda text: F.transform("seeds", lambda seed: with_cut(seed, text))))
    found = F.when(F.size("texts") > 1, F.array_distinct(found)).otherwise(found)
    return seeds_.select("doc_id", "other_id", found.alias("seeds"))


def _with_words(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """The matched seeds of each pair with the words around them in both texts."""

    def parts(seed: Column, at: str, cut: str) -> tuple[Column, Column]:
        before = F.least(seed[at], F.lit(WINDOW))
        around = F.concat(F.substring(seed[cut], F.lit(1), before), F.substring(seed[cut], before + SEED_WORDS + 1, F.lit(WINDOW)))
        return F.substring(seed[cut], before + 1, F.lit(SEED_WORDS)), F.struct(seed[at].alias("at"), around.alias("words"))

    def fits(seed: Column) -> Column:
        return parts(seed, "at", "cut")[0] == parts(seed, "other_at", "other_cut")[0]

    def sides(seed: Column) -> Column:
        return F.struct(parts(seed, "at", "cut")[1].alias("here"), parts(seed, "other_at", "other_cut")[1].alias("there"), seed["equal"].alias("equal"))

    texts = word_bytes(documents)
    pairs = _with_cuts(pairs.join(texts, "doc_id"), "at", "cut")
    pairs = _with_cuts(pairs.join(texts.withColumnRenamed("doc_id", "other_id"), "other_id"), "other_at", "other_cut")
    # Of several texts with one id, those count that have the seed there.
    return pairs.select("doc_id", "other_id", F.transform(F.filter("seeds", fits), sides).alias("seeds"))


def repeated_passages(documents: DataFrame) -> DataFrame:
    """(doc_id, other_id, start, end, other_start, other_end, agreement): passages shared by two documents.

    Positions count words. `other_id` is the smallest id among the documents that have the
    passage's seeds, two neighboring ones, or MIN_WORDS words in a row of it, so every copy but
    the first has a row, and the first one is named in them. Null ids, null and short texts have
    no rows; repeated rows count once.
    """
    first = seeds(documents).groupBy("seed").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count("*").alias("texts"))
    shared = checkpointed(first.filter("texts > 1").select("seed", "first"))
    found = seeds(documents, documents.sparkSession.sparkContext.broadcast(_bit_filter(shared)))
    rows = checkpointed(found.join(shared, "seed"))
    # Documents are paired by positions alone. Words follow for the pairs that may share a passage.
    matches = _by_first(rows).unionByName(_by_neighbors(rows))
    matches = matches.select("doc_id", F.col("link.doc_id").alias("other_id"), "at", F.col("link.at").alias("other_at"), "link.equal")
    # Grouping and the join with a document's words share one shuffle. A group is bounded by one document's seeds.
    pairs = matches.repartition("doc_id").groupBy("doc_id", "other_id").agg(F.collect_set(F.struct("at", "other_at", "equal")).alias("seeds"))
    enough = (F.size("seeds") > 1) | (F.col("seeds")[0]["equal"] == MIN_WORDS)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, stop = [], 0
            # The seeds of all pairs are read by column, which is faster than one by one.
            own = batch["seeds"].flatten()
            here, there = (list(zip(*(own.field(side).field(f).to_pylist() for f in ("at", "words")), strict=True)) for side in ("here", "there"))
            equal = own.field("equal").to_pylist()
            sizes = batch["seeds"].value_lengths()
            for doc_id, other_id, size in zip(*(c.to_pylist() for c in (batch["doc_id"], batch["other_id"], sizes)), strict=True):
                start, stop = stop, stop + size
                regions = aligned_regions(here[start:stop], there[start:stop], equal[start:stop])
                rows += [(doc_id, other_id, *region) for region in regions]
            if rows:
                types = [pa.int64(), pa.int64(), *[pa.int32()] * 4, pa.float64()]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "other_id", "start", "end", "other_start", "other_end", "agreement"]
    schema = "doc_id bigint, other_id bigint, start int, end int, other_start int, other_end int, agreement double"
    return _with_words(pairs.filter(enough), documents).mapInArrow(align, schema)


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that repeat across the documents."""
    return repeated_passages(read_corpus(spark, tables_dir, "documents"))
