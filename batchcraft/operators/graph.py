"""Iterative graph algorithms over edge DataFrames (src, dst).

Every algorithm is a loop of joins and aggregations; each round's state is persisted
and, every few rounds, checkpointed to the shared folder, so the plan stays short and
a lost executor recomputes at most a few rounds. Only one scalar per round (a change
count or the largest change) is read by the driver to decide when to stop.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchcraft.session import shared_dir

CHECKPOINT_EVERY = 5
EDGES_PER_TASK = 1_000_000  # a graph of so few edges is quicker to contract in one task than to shuffle


def _persist(df: DataFrame, round_no: int) -> DataFrame:
    if round_no % CHECKPOINT_EVERY == 0:
        shared_dir(df.sparkSession)
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def _checkpoint(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _fingerprint(edges: DataFrame) -> tuple[int, int]:
    """Number of edges and a sum of their hashes, to tell whether a round changed them."""
    row = edges.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)")).alias("h")).first()
    return row["n"], int(row["h"] or 0)


def pagerank(
    edges: DataFrame, damping: float = 0.85, tol: float = 1e-9, max_rounds: int = 100
) -> DataFrame:
    """(node, rank) with rank(v) = (1-d)/N + d * (sum of rank(u)/outdeg(u) over u->v
    + dangling rank / N). Duplicate edges count once. Stops when no rank moves more than
    `tol` or after `max_rounds` rounds. Each round is one job: the new ranks are built
    from the edges and the old ranks, and one aggregation over old and new gives both
    the largest change and the next round's dangling mass."""
    e = edges.select("src", "dst").distinct()
    outdeg = e.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("deg"))
    nodes = e.select(F.col("src").alias("node")).union(e.select(F.col("dst").alias("node"))).distinct()
    nodes = nodes.join(outdeg, "node", "left").select("node", F.col("deg").isNull().alias("dangling"))
    nodes = _persist(nodes, 0)
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    # Each edge carries its source's out-degree so a round is one join with the ranks.
    weighted = _persist(e.join(outdeg.withColumnRenamed("node", "src"), "src"), 0)
    ranks = _persist(nodes.withColumn("rank", F.lit(1.0 / n)), 0)
    dangling = nodes.filter("dangling").count() / n
    for round_no in range(1, max_rounds + 1):
        base = (1.0 - damping) / n + damping * dangling / n
        contrib = (
            weighted.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("rank") / F.col("deg")).alias("c"))
        )
        new = nodes.join(contrib, "node", "left").select(
            "node", "dangling", (F.lit(base) + damping * F.coalesce(F.col("c"), F.lit(0.0))).alias("rank")
        )
        new = _persist(new, round_no)
        stats = new.join(ranks.select("node", F.col("rank").alias("old")), "node").agg(
            F.max(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
            F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(0.0)).alias("dangling"),
        ).first()
        ranks.unpersist()
        ranks = new
        dangling = stats["dangling"] or 0.0
        if stats["delta"] is None or stats["delta"] <= tol:
            break
    return ranks.select("node", "rank")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): component is the smallest node of its undirected component.

    Star contraction: in turn, every node links its larger neighbors, and then its smaller
    ones, to the smallest node it knows. The edges become one star for each component in a
    number of rounds that grows with the logarithm of its size, not with its diameter. The
    loop ends when a round changes nothing.
    """
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    larger_first = (F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    links = _checkpoint(edges.filter(F.col("src") != F.col("dst")).select(*larger_first).distinct())
    state = _fingerprint(links)
    while state[0]:
        # In a single partition, the joins and aggregations of a round need no shuffle.
        gathered = (lambda df: df.coalesce(1)) if state[0] <= EDGES_PER_TASK else (lambda df: df)
        both = gathered(links.union(links.select("dst", "src")))
        smallest = both.groupBy("src").agg(F.least("src", F.min("dst")).alias("low"))
        large = both.join(smallest, "src").filter(F.col("dst") > F.col("src")).select(F.col("dst").alias("src"), F.col("low").alias("dst"))
        large = large.filter(F.col("src") != F.col("dst")).distinct()
        smallest = large.groupBy("src").agg(F.min("dst").alias("low"))
        small = large.join(smallest, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
        links = _checkpoint(gathered(small.filter(F.col("src") != F.col("dst")).union(smallest)).distinct())
        previous, state = state, _fingerprint(links)
        if state == previous:
            break
    found = links.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    return nodes.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def triangle_counts(edges: DataFrame) -> DataFrame:
    """(node, neighbors, triangles) of the undirected graph; repeated edges and loops are ignored.

    Each edge points from its end with fewer neighbors to the other (ties by node). No node
    then points to more than sqrt(2 * edges) others, so a hub's neighbors are never paired with
    each other: a triangle is found once, from its corner with the fewest neighbors.
    """
    links = edges.filter(F.col("src") != F.col("dst")).select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    links = _checkpoint(links)
    ends = links.select(F.col("a").alias("node")).union(links.select("b"))
    degrees = _checkpoint(ends.groupBy("node").agg(F.count(F.lit(1)).alias("neighbors")))
    place = F.struct("neighbors", "node")
    placed = links.join(degrees.select(F.col("node").alias("a"), place.alias("pa")), "a").join(
        degrees.select(F.col("node").alias("b"), place.alias("pb")), "b"
    )
    pointed = _checkpoint(placed.select(F.least("pa", "pb").alias("low"), F.greatest("pa", "pb").alias("high")))
    second = pointed.select("low", F.col("high").alias("other"))
    pairs = pointed.join(second, "low").filter(F.col("high") < F.col("other"))
    closing = pointed.select(F.col("low").alias("high"), F.col("high").alias("other"))
    corners = pairs.join(closing, ["high", "other"], "left_semi").select(F.explode(F.array("low.node", "high.node", "other.node")).alias("node"))
    counts = corners.groupBy("node").agg(F.count(F.lit(1)).alias("triangles"))
    return degrees.join(counts, "node", "left").select("node", "neighbors", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles"))


def bfs_hops(edges: DataFrame, source: str) -> DataFrame:
    """(node, hops): fewest directed hops from `source` to every reachable node.

    Each round merges the nodes one hop further into one table, which keeps its number of
    partitions. The edges are laid out by source once, and the join asks for a merge: broadcasting
    the frontier would pass every node through the driver."""
    e = _persist(edges.select("src", "dst").distinct().repartition("src"), 0)
    found = edges.sparkSession.createDataFrame([(source, 0)], "node string, hops int")
    hops = 0
    while True:
        frontier = found.filter(F.col("hops") == hops).select(F.col("node").alias("src"))
        hops += 1
        reached = e.join(frontier.hint("merge"), "src").select(F.col("dst").alias("node"), F.lit(hops).alias("hops"))
        grown = _persist(found.unionByName(reached).groupBy("node").agg(F.min("hops").alias("hops")), hops)
        last = grown.filter(F.col("hops") == hops).count() == 0
        found.unpersist()
        found = grown
        if last:
            return found


def follow_pointers(pointers: DataFrame) -> DataFrame:
    """(node, final, hops, is_loop) for a functional graph (node -> next).

    Starting at each node, pointers are followed while the current node has one. A walk
    ends at the first node without a pointer (final, with the number of pointers
    followed), or when it revisits a node (a loop: final null, hops up to the repeat).

    Pointers are doubled: each round joins every walk with the walk that starts where it
    stands, so a chain of n pointers takes about log2(n) rounds. A walk that has not ended
    after more pointers than there are nodes is in a loop.
    """
    steps = _checkpoint(pointers.select("node", "next"))
    total = steps.count()
    # `at` is where a walk stands after `hops` pointers.
    walks = _checkpoint(steps.select("node", F.col("next").alias("at"), F.lit(1).cast("bigint").alias("hops"), F.lit(False).alias("ended")))
    length = 1
    while True:
        onward = walks.select(F.col("node").alias("at"), F.col("at").alias("_at"), F.col("hops").alias("_hops"), F.col("ended").alias("_ended"))
        joined = walks.join(onward, "at", "left")
        moves = ~F.col("ended") & F.col("_hops").isNotNull()
        walks = _checkpoint(
            joined.select(
                "node",
                F.when(moves, F.col("_at")).otherwise(F.col("at")).alias("at"),
                (F.col("hops") + F.when(moves, F.col("_hops")).otherwise(F.lit(0))).alias("hops"),
                (F.col("ended") | F.col("_hops").isNull() | F.col("_ended")).alias("ended"),
            )
        )
        length *= 2
        if length > total or walks.filter("not ended").isEmpty():
            break
    ended = walks.filter("ended").select("node", F.col("at").alias("final"), F.col("hops").cast("int"), F.lit(False).alias("is_loop"))
    if length <= total or walks.filter("not ended").isEmpty():
        return ended
    return ended.unionByName(_loop_walks(steps.join(walks.filter("not ended").select("node"), "node", "left_semi"), walks.filter("not ended")))


def _loop_walks(steps: DataFrame, walks: DataFrame) -> DataFrame:
    """Hops up to the first repeated node, for walks that end in a loop.

    After equally many pointers, more than there are nodes, every walk stands on its loop.
    The walks that start on a loop then stand on all its nodes, so the places where walks
    stand are the loops' nodes. A node of a loop repeats after the loop's length; any other
    node after its distance to the loop more.
    """
    on_loop = _checkpoint(walks.select(F.col("at").alias("node")).distinct())
    loop_edges = steps.join(on_loop, "node", "left_semi")
    loops = connected_components(loop_edges.select(F.col("node").alias("src"), F.col("next").alias("dst")))
    lengths = loops.groupBy("component").agg(F.count(F.lit(1)).alias("length"))
    sized = _checkpoint(loops.join(lengths, "component").select("node", "length"))
    # Walks from outside end where they enter a loop.
    tails = steps.join(on_loop, "node", "left_anti")
    results = sized.select("node", F.lit(None).cast(steps.schema["node"].dataType).alias("final"), F.col("length").cast("int").alias("hops"), F.lit(True).alias("is_loop"))
    if tails.isEmpty():
        return results
    entered = follow_pointers(tails).select("node", F.col("final").alias("entry"), "hops")
    inside = sized.select(F.col("node").alias("entry"), "length")
    return results.unionByName(
        entered.join(inside, "entry").select("node", F.lit(None).cast(steps.schema["node"].dataType).alias("final"), (F.col("hops") + F.col("length")).cast("int").alias("hops"), F.lit(True).alias("is_loop"))
    )
