"""Triangles of the link graph, nearest stations and phrase search, checked against brute force."""

import itertools
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from batchcraft.operators.graph import triangle_counts
from batchcraft.operators.spatial import nearest_neighbors
from batchcraft.plans import  weather
from batchcraft.plans.access_log import load_requests
from batchcraft.sources.tables import read_table


def brute_triangles(edges):
    near = defaultdict(set)
    for a, b in edges:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    return {n: (len(near[n]), sum(b in near[a] for a, b in itertools.combinations(near[n], 2))) for n in near}


def test_triangles_match_brute_force(spark):
    rng = random.Random(5)
    edges = [(f"n{rng.randrange(40)}", f"n{rng.randrange(40)}") for _ in range(250)]
    edges += [("hub", f"n{i}") for i in range(40)] + [("n1", "hub"), ("alone", "alone")]
    got = {r["node"]: (r["neighbors"], r["triangles"]) for r in triangle_counts(spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert got == brute_triangles(edges)


def km(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = [[math.radians(v) for v in p] for p in (a, b)]
    h = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return round(2 * 6371 * math.asin(min(1, math.sqrt(h))), 3)


def brute_nearest(places, k=5):
    out = {}
    for name, place in places.items():
        best = sorted((km(place, other), neighbor) for neighbor, other in places.items() if neighbor != name)[:k]
        out |= {(name, rank): (neighbor, distance) for rank, (distance, neighbor) in enumerate(best, 1)}
    return out


def assert_nearest(rows, want):
    got = {(r[0], r["rank"]): (r["neighbor_id"], r["distance_km"]) for r in rows}
    assert set(got) == set(want)
    for key, (neighbor, distance) in want.items():
        assert got[key] == (neighbor, pytest.approx(distance, abs=0.0011)), key


def test_nearest_stations_match_all_pairs(spark, odd):
    stations = read_table(spark, odd, "stations")
    places = {
        r["station_id"]: (r["latitude"], r["longitude"]) for r in stations.collect()
        if r["latitude"] is not None and r["longitude"] is not None and abs(r["latitude"]) <= 90 and abs(r["longitude"]) <= 180
    }
    assert_nearest(weather.nearest_stations(stations).collect(), brute_nearest(places))


def test_neighbors_across_the_date_line_poles_and_crowded_places(spark):
    places = {"east": (10.0, 179.9), "west": (10.0, -179.9), "near": (10.0, 178.0), "pole": (90.0, 0.0), "ice": (89.5, 120.0), "snow": (89.5, -60.0)}
    places |= {f"crowd{i:02}": (48.0, 11.0) for i in range(20)}
    rows = [(name, *place) for name, place in places.items()] + [("lost", None, 3.0), ("off", 91.0, 3.0), (None, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "name string, lat double, lon double")
    assert_nearest(nearest_neighbors(df, "name", "lat", "lon", 3).collect(), brute_nearest(places, 3))
    few = df.filter(F.col("name").isin("east", "pole"))
    assert_nearest(nearest_neighbors(few, "name", "lat", "lon", 3).collect(), brute_nearest({n: places[n] for n in ("east", "pole")}, 3))
    assert nearest_neighbors(df.limit(0), "name", "lat", "lon", 3).count() == 0


def brute_phrases(searches, posts):
    out = Counter()
    for terms in searches:
        for post_id, tokens in posts:
            for start in range(len(tokens) - len(terms) + 1):
                if tokens[start:start + len(terms)] == terms:
                    out[" ".join(terms), post_id] += 1
    return out


def found_phrases(df):
    return {(r["phrase"], r["post_id"]): r["occurrences"] for r in df.collect()}
