"""Graph algorithms on long chains, long loops and random graphs, against plain Python."""

import random

from batchcraft.operators.graph import bfs_hops, connected_components, follow_pointers


def walk(pointers, node):
    seen, hops = {node}, 0
    while node in pointers:
        node, hops = pointers[node], hops + 1
        if node in seen:
            return None, hops, True
        seen.add(node)
    return node, hops, False


def pointer_rows(spark, pointers):
    found = follow_pointers(spark.createDataFrame(list(pointers.items()), "node bigint, next bigint")).collect()
    assert len(found) == len(pointers)
    return {r.node: (r.final, r.hops, r.is_loop) for r in found}


def test_long_chain_and_loop(spark):
    pointers = {i: i + 1 for i in range(300)} | {1000 + i: 1000 + (i + 1) % 37 for i in range(37)} | {2000: 2001, 2001: 1005, 3000: 3000}
    assert pointer_rows(spark, pointers) == {n: walk(pointers, n) for n in pointers}


def test_random_pointers(spark):
    rng = random.Random(3)
    pointers = {n: rng.randrange(60) for n in rng.sample(range(60), 45)}
    assert pointer_rows(spark, pointers) == {n: walk(pointers, n) for n in pointers}


def test_components_of_chain_loop_and_isolated_node(spark):
    chain = [(i, i + 1) for i in range(0, 200)]
    random.Random(1).shuffle(chain)
    edges = chain + [(500 + i, 500 + (i + 1) % 30) for i in range(30)] + [(900, 900)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "src bigint, dst bigint")).collect()}
    assert found == dict.fromkeys(range(201), 0) | dict.fromkeys(range(500, 530), 500) | {900: 900}


def test_distances_keep_their_number_of_partitions(spark):
    chain = spark.createDataFrame([(f"n{i:02d}", f"n{i + 1:02d}") for i in range(12)] + [("n05", "n01"), ("x", "n00")], "src string, dst string")
    found = bfs_hops(chain, "n00")
    assert {r["node"]: r["hops"] for r in found.collect()} == {f"n{i:02d}": i for i in range(13)}
    assert found.rdd.getNumPartitions() <= int(spark.conf.get("spark.sql.shuffle.partitions"))
