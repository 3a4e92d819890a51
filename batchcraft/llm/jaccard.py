"""Near-duplicate documents: a Jaccard join of shingle sets that treats small and large sets apart.

Sets of equal content form one class. Shingles are 64-bit hashes, so their order is a random
order that all sets share. Two classes link when their Jaccard similarity is 0.75 or more.

* Small sets are found by fixed-size subsets. Two linked sets of n shingles or fewer share
  0.75 n of them, so the two lowest shared ones are among the lowest n - ceil(0.75 n) + 2 of
  either. Every pair out of these is a key; linked small sets have one in common.
* For large sets the inverted lists of their SAMPLE lowest shingles are scanned. Up to that size
  this is the whole set, and no link can be missed. Of larger ones, linked sets share about three
  quarters of the samples, and fewer than SHARED with a probability of 1e-19, less than that of
  equal hashes. Lists of very common shingles are scanned only for sets with SHARED of them or
  more; other sets must have some of the rest in common.

The boundary between small and large is where the keys cost least, estimated from the
numbers of sets by size and the measured length of the lists.

Every class is first compared with the most typical member of its lists, which joins most
groups of copies at the cost of one comparison for each member; further rounds with other
members follow while many of them link. What is left between components is compared in full,
in cells of bounded size, where one matrix product counts the shared shingles of all members.
Pairs from short lists that share enough of their samples share a cell with others that met the
same texts, so a set is sent once for many pairs. Long lists with the same typical member, as
those of one text's copies, are compared as one. A cell returns only the links that hold its
components together, so results grow with the members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchcraft.llm.corpus import all_columns, checkpointed, lookup, read_corpus
from batchcraft.llm.shingles import mix, shingle_sets
from batchcraft.operators.graph import connected_components

PERCENT = 75
WIDTH = 5
SAMPLE = 128
SHARED = 45  # shingles that the samples of large linked sets have in common at least
FIRST_SAMPLE, FIRST_SHARED = 48, 7  # the same for a first look, which most sets without partners do not pass
COMMON = 64  # sets in the list of a common shingle
COMMON_LISTS = 32  # lists of common shingles that hold a set; sets that link by such shingles only share most of them
MIN_SUCCESS = 0.5  # share of comparisons with pivots that must find links for another round
CELL_SETS = 1200
CELL_SHINGLES = 300_000
FILTER_SLOTS = 1 << 23


def _set_key(shingles: np.ndarray) -> np.uint64:
    """A hash of a whole set."""
    return mix((shingles * np.uint64(0x9E3779B97F4A7C15)).sum(keepdims=True) ^ mix(shingles).sum())[0]


def sampled_sets(documents: DataFrame) -> DataFrame:
    """(doc_id, set_key, n, sample): each document's set by a hash of its content, its size, and its lowest shingles."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sizes, samples = [], [], []
            for shingles in shingle_sets(batch["text"], WIDTH):
                keys.append(_set_key(shingles))
                sizes.append(len(shingles))
                samples.append(shingles[:SAMPLE].copy())  # a view would keep the whole set in memory
            offsets = np.cumsum([0, *map(len, samples)], dtype=np.int32)
            lowest = np.concatenate(samples or [np.zeros(0, np.uint64)]).view(np.int64)
            columns = [
                batch["doc_id"].cast(pa.int64()),
                pa.array(np.array(keys, np.uint64).view(np.int64)),
                pa.array(sizes, pa.int64()),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(lowest)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "set_key", "n", "sample"])

    return documents.select("doc_id", "text").mapInArrow(rows, "doc_id bigint, set_key bigint, n bigint, sample array<bigint>")


def _slot(doc_id: Column) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(FILTER_SLOTS))


def _bit_filter(doc_ids: DataFrame) -> np.ndarray:
    """A bit for each hash value of the ids: one megabyte, whatever their number."""
    slot = _slot(F.col("doc_id")) + 1
    built = doc_ids.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    bits = np.zeros(FILTER_SLOTS // 8, np.uint8)
    for row in built.collect():
        part = np.frombuffer(row.bits, np.uint8)
        bits[(row.bucket - 1) * len(part) : row.bucket * len(part)] = part
    return bits


def whole_sets(documents: DataFrame, classes: DataFrame) -> DataFrame:
    """(cls, shingles) with all shingles of the given classes, read from one document of each.

    A bit filter of the documents wanted spares the work on most others.
    """
    wanted = documents.sparkSession.sparkContext.broadcast(_bit_filter(classes.select("doc_id")))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch["slot"].to_numpy()
            chosen = np.flatnonzero(wanted.value[slots >> 3] >> (slots & 7) & 1)
            for part in np.array_split(chosen, len(chosen) // 500 + 1):
                own = batch.take(pa.array(part))
                sets = list(shingle_sets(own["text"], WIDTH))
                keys = pa.array(np.array([_set_key(s) for s in sets], np.uint64).view(np.int64))
                yield pa.RecordBatch.from_arrays([own["doc_id"].cast(pa.int64()), keys, pa.array([s.tobytes() for s in sets], pa.binary())], names)

    names = ["doc_id", "set_key", "shingles"]
    slotted = documents.filter("doc_id is not null").select("doc_id", "text", _slot(F.col("doc_id")).alias("slot"))
    sets = slotted.mapInArrow(rows, "doc_id bigint, set_key bigint, shingles binary")
    # An id may have several texts.
    return sets.join(classes.select("cls", "doc_id", "set_key"), ["doc_id", "set_key"]).dropDuplicates(["cls"]).select("cls", "shingles")


def _shared_needed(n: Column) -> Column:
    """How many shingles a set of n has at least in common with a linked one."""
    return F.ceil(n * F.lit(PERCENT / 100))


def _subset_prefix(n: int) -> int:
    return n - -(-n * PERCENT // 100) + 2


def _least_shared(n: Column, sample: int, shared: int) -> Column:
    """Shingles that the samples of a set of size n and of a linked one have in common.

    The samples are whole sets if neither set is larger.
    """
    return F.when(n <= sample * PERCENT // 100, _shared_needed(n)).otherwise(shared)


def sets_with_partners(classes: DataFrame) -> DataFrame:
    """Without classes that have too few of their lowest shingles in common with others to link."""
    entries = classes.select("set_key", "n", F.explode(F.slice("sample", 1, FIRST_SAMPLE)).alias("key"))
    repeated = entries.groupBy("key").count().filter("count > 1").select("key")
    counted = entries.join(repeated, "key", "left_semi").groupBy("set_key", "n").count()
    partnered = counted.filter(F.col("count") >= _least_shared(F.col("n"), FIRST_SAMPLE, FIRST_SHARED))
    return classes.join(partnered.select("set_key", "n"), ["set_key", "n"], "left_semi")


def size_boundary(classes: DataFrame) -> int:
    """The largest size of a small set, such that subset keys and list entries cost least together.

    A list entry costs itself and what the list holds besides; that length is measured.
    """
    by_size = dict(classes.groupBy(F.least("n", F.lit(SAMPLE + 1)).alias("n")).count().collect())
    lengths = classes.select(F.explode("sample").alias("key")).groupBy("key").count()
    moments = lengths.agg(F.sum("count"), F.sum(F.least("count", F.lit(COMMON)) * F.col("count"))).first()
    length = (moments[1] or 1) / (moments[0] or 1)

    def cost(limit: int) -> float:
        subsets = sum(c * _subset_prefix(n) * (_subset_prefix(n) - 1) / 2 for n, c in by_size.items() if n <= limit)
        entries = sum(c * min(n, SAMPLE) * length for n, c in by_size.items() if n > limit * PERCENT / 100)
        return subsets + entries

    return min(range(2, SAMPLE + 1), key=cost)


def inverted_lists(classes: DataFrame, boundary: int) -> DataFrame:
    """(key, cls, n, long, shared, needed) of the lists to scan; linked classes are in one list at least.

    `long` tells lists of more than COMMON sets, `shared` is the number of a set's shingles that
    other sets have, and `needed` the number of short lists in which a large set meets one
    that it links with, unless they meet in a long one.
    """
    small = F.col("n") <= boundary
    prefix = (F.col("n") - _shared_needed(F.col("n")) + 2).cast("int")
    pair_up = lambda a, i: F.transform(F.slice("sample", i + 2, F.greatest(prefix - i - 1, F.lit(0))), lambda b: F.xxhash64(a, b))
    subsets = F.flatten(F.transform(F.slice("sample", 1, prefix), pair_up))
    shingles = F.when(F.col("n") > boundary * PERCENT / 100, F.col("sample")).otherwise(F.array().cast("array<bigint>"))
    entries = classes.select("cls", "n", F.lit(False).alias("subset"), F.explode(shingles).alias("key")).unionByName(
        classes.filter(small).select("cls", "n", F.lit(True).alias("subset"), F.explode(subsets).alias("key"))
    )
    lengths = entries.groupBy("key", "subset").agg(F.count(F.lit(1)).alias("length")).filter("length > 1")
    own = Window.partitionBy("cls")  # a class has a bounded number of keys
    sample = F.least("n", F.lit(SAMPLE))
    long = F.col("length") > COMMON
    counted = (
        entries.join(lengths, ["key", "subset"])
        .withColumn("long", long)
        .withColumn("shared", F.count_if(~F.col("subset")).over(own))
        .withColumn("common", F.count_if(~F.col("subset") & F.col("long")).over(own))
        .withColumn("place", F.count_if(~F.col("subset") & F.col("long")).over(own.orderBy(F.col("key") < 0, "key")))
    )
    least = _least_shared(F.col("n"), SAMPLE, SHARED)
    mostly_common = F.col("common") >= least
    listed = ~F.col("long") | (mostly_common & (F.col("place") <= COMMON_LISTS))
    needed = F.greatest(least - F.col("common"), F.lit(1))
    return counted.filter(F.col("subset") | ((F.col("shared") >= least) & listed)).select("key", "cls", "n", "long", "shared", needed.alias("needed"))


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of classes whose whole sets are similar enough."""

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["left"], batch["right"], strict=True):
                a, b = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = np.sort(np.concatenate([a, b]), kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= PERCENT * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sides = pairs.join(sets.select(F.col("cls").alias("a"), F.col("shingles").alias("left")), "a")
    sides = sides.join(sets.select(F.col("cls").alias("b"), F.col("shingles").alias("right")), "b")
    return sides.select("a", "b", "left", "right").mapInArrow(similar, "a bigint, b bigint")


def _may_link(n: Column, m: Column) -> Column:
    return F.least(n, m) * 100 >= F.greatest(n, m) * PERCENT


def _spanning_links(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect the same sets as all links among them do, one less than members."""
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, column = owner[times[column] > 1], (np.cumsum(times > 1) - 1)[column[times[column] > 1]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared, width = np.zeros((len(sets), len(sets)), np.float32), 2048
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, [first, first + width])
        has = np.zeros((len(sets), width), np.float32)
        has[owner[low:high], column[low:high] - first] = 1
        shared += has @ has.T
    waiting, links = np.ones(len(sets), bool), []
    for root in range(len(sets)):
        if waiting[root]:
            waiting[root], reached = False, [root]
            for node in reached:
                linked = 100 * shared[node] >= PERCENT * (sizes[node] + sizes - shared[node])
                found = np.flatnonzero(linked & waiting)
                waiting[found] = False
                reached += found.tolist()
                links += [(node, other) for other in found.tolist()]
    return links


def _blocks() -> Column:
    """Into how many blocks a group of classes is dealt, so that a cell of two blocks is of bounded size."""
    return F.ceil(F.greatest(F.count(F.lit(1)) / CELL_SETS, F.sum("n") / CELL_SHINGLES)).cast("int")


def _block(blocks: str = "blocks") -> Column:
    return F.pmod(F.xxhash64("cls"), F.col(blocks)).cast("int")


def _cells_of_long_lists(members: DataFrame, cores: DataFrame) -> DataFrame:
    """(cell, cls): all classes of each long list meet, if it has more than one component.

    Copies of one text are together in many lists. Lists with the same typical member form a family,
    which has each class once. A family is dealt into blocks, and every two blocks meet in a cell, so no
    task holds a whole family.
    """
    typical = members.groupBy("key").agg(F.min(F.struct(-F.col("shared"), F.xxhash64("cls"), "cls")).alias("typical"))
    families = typical.join(cores.select("key"), "key", "left_semi").select("key", F.col("typical.cls").alias("family"))
    mixed = members.join(families, "key").select("family", "cls", "n").distinct()
    dealt = mixed.join(mixed.groupBy("family").agg(_blocks().alias("blocks")), "family").withColumn("block", _block())
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: (i != F.col("block")) | (F.col("blocks") == 1))
    met = dealt.select("family", "cls", "block", F.explode(others).alias("other"))
    return met.select(F.xxhash64("family", F.least("block", "other"), F.greatest("block", "other")).alias("cell"), "cls")


def _cells_of_pairs(pairs: DataFrame, members: DataFrame, pivots: DataFrame) -> DataFrame:
    """(cell, cls): both classes of each pair meet. Classes with the same pivot are dealt into the same blocks."""
    homes = pivots.select(F.col("a").alias("cls"), F.col("b").alias("home"))
    housed = members.select("cls", "n").distinct().join(homes, "cls", "left").withColumn("home", F.coalesce("home", "cls"))
    sizes = housed.groupBy("home").agg(_blocks().alias("blocks"))
    places = housed.join(sizes, "home").select("cls", F.xxhash64("home", _block()).alias("place"))
    placed = pairs.join(places.select(F.col("cls").alias("a"), F.col("place").alias("x")), "a").join(
        places.select(F.col("cls").alias("b"), F.col("place").alias("y")), "b"
    )
    return placed.select(F.xxhash64(F.least("x", "y"), F.greatest("x", "y")).alias("cell"), F.explode(F.array("a", "b")).alias("cls")).distinct()


def _links_in_cells(cells: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) that connect the classes of each cell."""

    def compare(cell: pa.Table) -> pa.Table:
        cell = cell.combine_chunks()
        links = _spanning_links([np.frombuffer(v.as_buffer(), np.uint64) for v in cell["shingles"]])
        ends = np.array(links, np.int64).reshape(-1, 2)
        cls = cell["cls"].to_numpy()
        return pa.table({"a": cls[ends[:, 0]], "b": cls[ends[:, 1]]})

    return cells.join(sets, "cls").select("cell", "cls", "shingles").groupBy("cell").applyInArrow(compare, "a bigint, b bigint")


def linked_components(lists: DataFrame, sets: DataFrame, boundary: int) -> DataFrame:
    """(node, component) of the classes that link with others."""
    links, first, rounds = None, None, 0
    members = lists.withColumn("label", F.col("cls"))
    while True:
        tested = checkpointed(_pivot_pairs(members, rounds))
        found = checkpointed(verified(tested, sets))
        links = found if links is None else links.union(found)
        first = first or tested
        components = checkpointed(_components(links))
        labels = components.select(F.col("node").alias("cls"), F.col("component").alias("label"))
        members = lists.join(labels, "cls", "left").withColumn("label", F.coalesce("label", "cls"))
        rounds += 1
        if found.count() <= MIN_SUCCESS * tested.count():
            break
    members = checkpointed(members)
    cores = checkpointed(_list_cores(members))
    pairs = _pairs_between_components(members.filter("not long"), cores, boundary)
    cells = _cells_of_pairs(pairs, members, first).union(_cells_of_long_lists(members.filter("long"), cores))
    return _components(links.union(checkpointed(_links_in_cells(cells, sets))))


def _components(links: DataFrame) -> DataFrame:
    return connected_components(links.select(F.col("a").alias("src"), F.col("b").alias("dst")))


def _list_cores(members: DataFrame) -> DataFrame:
    """(key, core): lists with more than one component, and the largest one of each."""
    shares = members.groupBy("key", "label").agg(F.count(F.lit(1)).alias("size"))
    cores = shares.groupBy("key").agg(F.max(F.struct("size", "label")).alias("core"), F.count(F.lit(1)).alias("components"))
    return cores.filter("components > 1").select("key", F.col("core.label").alias("core"))


def _pivot_pairs(members: DataFrame, round_no: int) -> DataFrame:
    """(a, b): each class with that pivot of its lists which it meets most often, in another component.

    First, the pivot of a list is the member that has most in common with others: the text
    that the rest were copied from, or one close to it. Later it is any member of one component,
    the same component for many lists.
    """
    typical = -F.col("shared") if round_no == 0 else F.xxhash64("label", F.lit(round_no))
    order = F.struct(typical.alias("x"), F.xxhash64("cls", F.lit(round_no)).alias("y"), "cls", "n", "label")
    pivots = members.groupBy("key").agg(F.min(order).alias("pivot")).select(
        "key", F.col("pivot.cls").alias("b"), F.col("pivot.n").alias("m"), F.col("pivot.label").alias("other")
    )
    meetings = members.join(pivots, "key").filter((F.col("label") != F.col("other")) & _may_link(F.col("n"), F.col("m")))
    counted = meetings.groupBy(F.col("cls").alias("a"), "b").count()
    return counted.groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b"))


def _pairs_between_components(members: DataFrame, cores: DataFrame, boundary: int) -> DataFrame:
    """All pairs of one list but different components, that share enough of their samples.

    In each list, the members outside its largest component meet the others; those inside
    do not meet each other.
    """
    mixed = members.join(cores.select("key", "core"), "key")
    outside = mixed.filter("label != core").select(
        "key", F.col("cls").alias("a"), F.col("n").alias("n_a"), F.col("label").alias("label_a"), F.col("needed").alias("needed_a")
    )
    once = (F.col("label") == F.col("core")) | (F.col("a") < F.col("cls"))
    pairs = outside.join(mixed, "key").filter(once & (F.col("label_a") != F.col("label")) & _may_link(F.col("n_a"), F.col("n")))
    larger, needed = F.greatest("n_a", "n"), F.least("needed_a", "needed")
    ends = (F.least("a", "cls").alias("a"), F.greatest("a", "cls").alias("b"))
    counted = pairs.groupBy(*ends, larger.alias("larger"), needed.alias("needed")).count()
    return counted.filter((F.col("larger") <= boundary) | (F.col("count") >= F.col("needed"))).select("a", "b")


def similar_documents(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of each document.

    component_id is the smallest doc_id that links lead to. Documents without words link
    with nothing and are their own component, as is a row with a null id whose text no
    other row has. Repeated rows give repeated results; an empty table gives no rows.
    """
    sets = checkpointed(sampled_sets(documents))
    copies = sets.filter("n > 0").groupBy("set_key", "n")
    grouped = copies.agg(F.min("doc_id").alias("doc_id"), F.first("sample").alias("sample")).filter("doc_id is not null")
    # Numbered before they are stored, so that the numbers stay.
    classes = checkpointed(sets_with_partners(grouped).withColumn("cls", F.monotonically_increasing_id()))
    boundary = size_boundary(classes)
    lists = checkpointed(inverted_lists(classes, boundary))
    listed = classes.join(lists.select("cls").distinct(), "cls", "left_semi")
    components = linked_components(lists, checkpointed(whole_sets(documents, listed)), boundary)
    linked = classes.select("cls", "set_key", "n", "doc_id").join(components.withColumnRenamed("node", "cls"), "cls")
    smallest = linked.groupBy("component").agg(F.min("doc_id").alias("linked_id"))
    linked = linked.join(smallest, "component").select("set_key", "n", "linked_id")
    named = copies.agg(F.min("doc_id").alias("first_id")).join(linked, ["set_key", "n"], "left")
    return (
        sets.select("doc_id", "set_key", "n")
        .join(named, ["set_key", "n"], "left")
        .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("linked_id", "first_id", "doc_id").alias("component_id"))
    )


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each component: that with the smallest id. All columns are kept.

    Rows without an id stay. If a row is repeated, one of the equal rows stays.
    """
    found = checkpointed(similar_documents(documents))
    ids = found.filter("doc_id is not null").groupBy("doc_id").agg(
        F.min(F.col("component_id") != F.col("doc_id")).alias("copy"), (F.count(F.lit(1)) > 1).alias("repeated")
    )
    marked = checkpointed(ids.filter("copy or repeated"))
    kept = documents.join(lookup(marked.filter("copy")), "doc_id", "left_anti").select(*all_columns(documents))
    again = marked.filter("repeated and not copy")
    if again.isEmpty():
        return kept
    once = kept.join(lookup(again), "doc_id", "left_semi").select(*all_columns(documents)).dropDuplicates(["doc_id", "text"])
    return kept.join(lookup(again), "doc_id", "left_anti").select(*all_columns(documents)).unionByName(once)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates among all documents."""
    return similar_documents(read_corpus(spark, tables_dir, "documents"))
