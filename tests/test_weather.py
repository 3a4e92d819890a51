"""Weather jobs checked against a plain-Python reading of the fixed-width lines."""

import datetime as dt
import re
import statistics
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from batchcraft.plans import weather as W
from batchcraft.sources.tables import read_table

INT = re.compile(r"^[+-]?[0-9]+$")
FIELDS = [(1, 6), (7, 5), (12, 8), (20, 4), (25, 6), (31, 7), (38, 5), (43, 5), (49, 5), (55, 5), (61, 3), (65, 4)]


def sub(line, start, width):
    return line[start - 1:start - 1 + width]


def parse(line):
    if len(line) < 69 or not all(INT.match(sub(line, s, w)) for s, w in FIELDS):
        return None
    d, t = sub(line, 12, 8), sub(line, 20, 4)
    if not (d.isdigit() and t.isdigit()):
        return None
    try:
        ts = dt.datetime(int(d[:4]), int(d[4:6]), int(d[6:]), int(t[:2]), int(t[2:]))
    except ValueError:
        return None
    temp = int(sub(line, 43, 5))
    return {
        "station_id": sub(line, 1, 6) + "-" + sub(line, 7, 5),
        "observed_at": ts,
        "air_temp_c": None if temp == 9999 else temp / 10,
        "air_temp_quality": sub(line, 48, 1),
        "pressure_hpa": None if int(sub(line, 55, 5)) == 99999 else int(sub(line, 55, 5)) / 10,
        "remarks": line[69:] or None,
    }


@pytest.fixture(scope="module")
def lines(odd):
    rows = pq.read_table(f"{odd}/weather_records.parquet").to_pylist()
    return {(r["source_file"], r["line_no"]): r["line"] for r in rows}


def readings(lines):
    out = []
    for k, line in lines.items():
        p = parse(line)
        if p and p["air_temp_c"] is not None and p["air_temp_quality"] in "01459":
            out.append((k, p))
    return out


def test_observations_match(spark, odd, lines):
    got = {(r["source_file"], r["line_no"]): r for r in W.observations(read_table(spark, odd, "weather_records")).collect()}
    want = {k: p for k, line in lines.items() if (p := parse(line))}
    assert set(got) == set(want)
    for k, p in want.items():
        for c, v in p.items():
            assert got[k][c] == v, (k, c)
        assert got[k]["year"] == p["observed_at"].year


def test_min_max_by_station_year(spark, odd, lines):
    groups = defaultdict(list)
    for _, p in readings(lines):
        groups[(p["station_id"], p["observed_at"].year)].append(p["air_temp_c"])
    df = W.min_max_temperature_by_station_year(read_table(spark, odd, "weather_records"), read_table(spark, odd, "stations"))
    got = {(r["station_id"], r["year"]): (r["min_temp_c"], r["max_temp_c"], r["readings"]) for r in df.collect()}
    assert got == {k: (min(v), max(v), len(v)) for k, v in groups.items()}


def test_max_temperature_ignores_repeats(spark, odd, lines):
    by_year = defaultdict(list)
    for line in lines.values():
        if len(line) >= 69 and INT.match(sub(line, 12, 4)) and INT.match(sub(line, 43, 5)):
            t = int(sub(line, 43, 5))
            if t != 9999 and sub(line, 48, 1) in "01459":
                by_year[int(sub(line, 12, 4))].append(t / 10)
    got = {r["year"]: r["max_temp_c"] for r in W.max_temperature(read_table(spark, odd, "weather_records")).collect()}
    assert got == {y: max(v) for y, v in by_year.items()}


def test_quality_report_adds_up(spark, odd, lines):
    df = W.weather_quality_report(read_table(spark, odd, "weather_records"))
    rows = df.collect()
    assert sum(r["lines"] for r in rows) == len(lines)
    for r in rows:
        assert r["malformed"] + r["missing_temp"] + r["suspect_temp"] + r["valid_temp"] == r["lines"]


def test_percentiles_rank_error(spark, odd, lines):
    groups = defaultdict(list)
    for _, p in readings(lines):
        groups[(p["station_id"], p["observed_at"].year)].append(p["air_temp_c"])
    df = W.temperature_percentiles_approx(read_table(spark, odd, "weather_records"))
    for r in df.collect():
        vals = groups[(r["station_id"], r["year"])]
        n = len(vals)
        assert r["n"] == n
        for q, v in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            assert v in vals
            assert sum(x < v for x in vals) <= q * n + 0.01 * n + 1
            assert sum(x <= v for x in vals) >= q * n - 0.01 * n - 1


def test_trend_matches_least_squares(spark, odd, lines):
    annual = defaultdict(lambda: defaultdict(list))
    for _, p in readings(lines):
        annual[p["station_id"]][p["observed_at"].year].append(p["air_temp_c"])
    got = {r["station_id"]: r for r in W.temperature_trend(read_table(spark, odd, "weather_records")).collect()}
    want = {}
    for s, years in annual.items():
        if len(years) >= 5:
            xs = sorted(years)
            ys = [statistics.fmean(years[x]) for x in xs]
            slope, intercept = statistics.linear_regression(xs, ys)
            want[s] = (slope, intercept + slope * 2000)
    assert set(got) == set(want)
    for s, (slope, at2000) in want.items():
        assert got[s]["slope_c_per_year"] == pytest.approx(slope, rel=1e-9, abs=1e-9)
        assert got[s]["intercept_c"] == pytest.approx(at2000, rel=1e-9, abs=1e-9)


def test_observation_gaps_brute_force(spark, sf001):
    rows = pq.read_table(f"{sf001}/weather_records.parquet").to_pylist()
    lines = {(r["source_file"], r["line_no"]): r["line"] for r in rows}
    stations = pq.read_table(f"{sf001}/stations.parquet").to_pylist()
    days = defaultdict(set)
    for line in lines.values():
        p = parse(line)
        if p:
            days[p["station_id"]].add(p["observed_at"].date())
    want = set()
    for s in stations:
        inside = sorted(d for d in days[s["station_id"]] if s["begin_date"] <= d <= s["end_date"])
        marks = [s["begin_date"] - dt.timedelta(days=1)] + inside + [s["end_date"] + dt.timedelta(days=1)]
        for a, b in zip(marks, marks[1:]):
            if (b - a).days - 1 >= 30:
                want.add((s["station_id"], a + dt.timedelta(days=1), b - dt.timedelta(days=1), (b - a).days - 1))
    got = W.station_observation_gaps(read_table(spark, sf001, "weather_records"), read_table(spark, sf001, "stations"))
    assert {(r[0], r[1], r[2], r[3]) for r in got.collect()} == want
