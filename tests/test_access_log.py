"""Access log parsing and reports, checked against a plain-Python parser."""

import datetime as dt
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from batchcraft.plans import access_log as A
from batchcraft.sources.tables import read_table

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
Q = r'"((?:[^"\\]|\\.)*)"'
LINE = re.compile(
    r"^(\d{1,3}(?:\.\d{1,3}){3}|[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}) (\S+) (\S+) "
    r"\[(\d{2})/(\w{3})/(\d{4}):(\d{2}):(\d{2}):(\d{2}) ([+-])(\d{2})(\d{2})\] "
    + Q + r" (\d{3}) (\d+|-) " + Q + " " + Q + r"(?: (\d+))?$"
)


def parse(line):
    m = LINE.match(line)
    if not m:
        return None
    g = m.groups()
    if g[4] not in MONTHS:
        return None
    try:
        local = dt.datetime(int(g[5]), MONTHS.index(g[4]) + 1, int(g[3]), int(g[6]), int(g[7]), int(g[8]))
    except ValueError:
        return None
    off = (int(g[10]) * 60 + int(g[11])) * (-1 if g[9] == "-" else 1)
    parts = g[12].split(" ")
    three = len(parts) == 3

    def unq(v):
        return None if v == "-" else re.sub(r'\\(["\\])', r"\1", v)

    return {
        "client_ip": g[0], "ident": g[1], "user_name": None if g[2] == "-" else g[2],
        "event_time": local - dt.timedelta(minutes=off),
        "method": parts[0] if three else None, "target": parts[1] if three else None,
        "protocol": parts[2] if three else None, "status": int(g[13]),
        "bytes": None if g[14] == "-" else int(g[14]), "referer": unq(g[15]), "agent": unq(g[16]),
        "duration_us": int(g[17]) if g[17] else None,
    }


def brute_requests(path):
    rows = pq.read_table(path).to_pylist()
    first = {}
    for r in rows:
        k = (r["file_name"], r["byte_offset"])
        if k not in first or (r["received_at"], r["line"]) < (first[k]["received_at"], first[k]["line"]):
            first[k] = r
    out = {}
    for k, r in first.items():
        p = parse(r["line"])
        if p is not None:
            p["received_at"] = r["received_at"]
            out[k] = p
    return out


@pytest.fixture(scope="module")
def expected(odd):
    return brute_requests(f"{odd}/access_log.parquet")


@pytest.fixture(scope="module")
def reqs(spark, odd):
    return A.requests(read_table(spark, odd, "access_log")).cache()


def test_requests_match_plain_parser(reqs, expected):
    got = {(r["file_name"], r["byte_offset"]): r.asDict() for r in reqs.collect()}
    assert set(got) == set(expected)
    for k, e in expected.items():
        g = got[k]
        for c, v in e.items():
            assert g[c] == v, (k, c, g[c], v)
        assert g["event_date"] == e["event_time"].date()


def test_quarantine_is_the_rest(spark, odd, expected):
    q = A.quarantine(read_table(spark, odd, "access_log"))
    rows = pq.read_table(f"{odd}/access_log.parquet").to_pylist()
    positions = {(r["file_name"], r["byte_offset"]) for r in rows}
    got = {(r[0], r[1]) for r in q.select("file_name", "byte_offset").collect()}
    assert got == positions - set(expected)


def test_hand_built_lines(spark):
    # Made-up log lines for the test: escapes, an impossible date, a leap second,
    # binary junk as the request and an IPv6 client.
    lines = [
        r'10.0.0.1 - alice [01/Feb/2023:10:00:00 +0100] "GET /a?q=1 HTTP/1.1" 200 12 "-" "Agent \"x\" \\ y" 77',
        r'10.0.0.1 - - [30/Feb/2023:10:00:00 +0100] "GET / HTTP/1.1" 200 1 "-" "-"',
        r'10.0.0.1 - - [01/Feb/2023:10:00:60 +0100] "GET / HTTP/1.1" 200 1 "-" "-"',
        r'2001:db8::1 - - [01/Feb/2023:23:30:00 -0530] "\x16\x03\x01" 400 - "-" "-"',
        "",
    ]
    raw = spark.createDataFrame(
        [("f", i, dt.datetime(2023, 2, 2), line) for i, line in enumerate(lines)],
        "file_name string, byte_offset bigint, received_at timestamp_ntz, line string",
    )
    got = {r["byte_offset"]: r for r in A.requests(raw).collect()}
    assert sorted(got) == [0, 3]
    a = got[0]
    assert a["event_time"] == dt.datetime(2023, 2, 1, 9, 0, 0)
    assert a["agent"] == 'Agent "x" \\ y' and a["referer"] is None and a["duration_us"] == 77
    assert (a["method"], a["target"], a["protocol"]) == ("GET", "/a?q=1", "HTTP/1.1")
    b = got[3]
    assert b["event_time"] == dt.datetime(2023, 2, 2, 5, 0, 0) and b["event_date"] == dt.date(2023, 2, 2)
    assert b["method"] is None and b["bytes"] is None and b["user_name"] is None


def test_status_counts_and_top_paths(reqs, expected):
    counts = Counter()
    bytes_ = defaultdict(int)
    paths = Counter()
    for e in expected.values():
        k = (e["event_time"].date(), e["status"])
        counts[k] += 1
        bytes_[k] += e["bytes"] or 0
        if e["target"] is not None:
            paths[e["target"].split("?", 1)[0]] += 1
    got = {(r["event_date"], r["status"]): (r["hits"], r["bytes"]) for r in A.status_counts_daily(reqs).collect()}
    assert got == {k: (counts[k], bytes_[k]) for k in counts}
    top = [(r["rank"], r["path"], r["hits"]) for r in A.top_paths(reqs).orderBy("rank").collect()]
    want = sorted(paths.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    assert top == [(i + 1, p, n) for i, (p, n) in enumerate(want)]


def brute_sessions(expected, gap=1800):
    by_ip = defaultdict(list)
    for (f, o), e in expected.items():
        by_ip[e["client_ip"]].append((e["event_time"], f, o, e))
    out = {}
    for ip, rows in by_ip.items():
        rows.sort(key=lambda r: r[:3])
        cur = None
        for t, f, o, e in rows:
            if cur is None or (t - cur["end"]).total_seconds() > gap:
                cur = {"start": t, "end": t, "rows": []}
                out[(ip, t)] = cur
            cur["end"] = t
            cur["rows"].append(e)
    return out


def test_sessionize_matches_sequential_scan(reqs, expected):
    want = brute_sessions(expected)
    got = A.sessionize_visits(reqs).collect()
    assert len(got) == len(want)
    for r in got:
        s = want[(r["client_ip"], r["session_start"])]
        paths = [e["target"].split("?", 1)[0] if e["target"] is not None else None for e in s["rows"]]
        assert r["session_end"] == s["end"] and r["hits"] == len(s["rows"])
        assert r["distinct_paths"] == len({p for p in paths if p is not None})
        assert r["pages"] == sum(1 for p in paths if p is not None and not p.startswith("/static/") and p != "/favicon.ico")
        users = [e["user_name"] for e in s["rows"] if e["user_name"] is not None]
        assert r["user_name"] == (min(users) if users else None)


def test_sessions_do_not_depend_on_bucket_width(reqs):
    base = A.sessionize_visits(reqs)
    from batchcraft.operators.sessions import sessionize

    rows = sessionize(reqs, "client_ip", "event_time", 1800, order=["file_name", "byte_offset"], bucket_seconds=600)
    other = A.summarize_sessions(rows).select(*base.columns)
    assert base.exceptAll(other).count() == 0 and other.exceptAll(base).count() == 0


def test_sessions_shuffle_only_what_they_need(spark, sf001):
    from batchcraft.operators.sessions import sessionize

    lines = read_table(spark, sf001, "access_log")

    def sorted_by(carry):
        rows = sessionize(lines, "file_name", "received_at", 1800, order=["byte_offset"], carry=carry).select("line", "session_start")
        plan = rows._jdf.queryExecution().executedPlan().toString()
        return [step for step in plan.splitlines() if "Sort [" in step and "byte_offset" in step]

    assert sorted_by(["line"]) and not sorted_by([])


def test_page_transitions_total(reqs, expected):
    sessions = brute_sessions(expected)
    n_moves = sum(len(s["rows"]) - 1 for s in sessions.values())
    got = A.page_transitions(reqs).agg(F.sum("moves")).first()[0]
    assert got == n_moves


def test_heavy_hitters_meet_bounds(reqs, expected):
    paths = Counter(e["target"].split("?", 1)[0] for e in expected.values() if e["target"] is not None)
    n = sum(paths.values())
    got = {r["path"]: r["est_hits"] for r in A.heavy_hitter_paths_approx(reqs).collect()}
    for p, c in paths.items():
        if c >= 0.005 * n:
            assert p in got
        if c < 0.004 * n:
            assert p not in got
    for p, est in got.items():
        assert abs(est - paths[p]) <= 0.001 * n


def test_unique_visitors_approx_within_bound(reqs):
    exact = {r["event_date"]: r["visitors"] for r in A.unique_visitors_daily(reqs).collect()}
    approx = {r["event_date"]: r["visitors_est"] for r in A.unique_visitors_approx(reqs).collect()}
    assert set(exact) == set(approx)
    for d, v in exact.items():
        assert abs(approx[d] - v) <= 0.05 * v


def test_log_file_gaps_small_buckets(spark, odd):
    raw = read_table(spark, odd, "access_log")
    a = A.log_file_gaps(raw)
    b = A.log_file_gaps(raw, bucket_bytes=500)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_daily_runs_are_rerunnable_and_add_up(spark, sf001, tmp_path):
    import datetime as dt

    raw = read_table(spark, sf001, "access_log")
    days = sorted(r[0] for r in raw.select(F.to_date("received_at")).distinct().collect())
    root = str(tmp_path / "daily")
    A.RequestTable(spark, root).add_received(raw, days[0], days[-3] - dt.timedelta(days=1))
    for day in days[-3:]:
        first = sorted(A.daily_log_batch(spark, raw, root, day).collect())
        again = sorted(A.daily_log_batch(spark, raw, root, day).collect())
        assert first == again
    table = spark.read.parquet(f"{root}/requests").select(*A.REQUEST_COLUMNS)
    ref = A.requests(raw)
    assert table.exceptAll(ref).count() == 0 and ref.exceptAll(table).count() == 0


def test_separator_characters_inside_fields(spark):
    # Made-up lines with control characters inside quoted fields and the user field.
    lines = [
        '10.0.0.1 - a\u0000b [01/Feb/2023:10:00:00 +0000] "GET /x HTTP/1.1" 200 5 "r\u0001\u0000f" "ag\u0001\u0003ent"',
        '10.0.0.1 - - [01/Feb/2023:10:00:00 +0000] "GET /\u0000 HTTP/1.1" 200 5 "-" "-" 12',
    ]
    raw = spark.createDataFrame(
        [("f", i, None, line) for i, line in enumerate(lines)],
        "file_name string, byte_offset bigint, received_at timestamp_ntz, line string",
    )
    got = {r["byte_offset"]: r for r in A.requests(raw).collect()}
    assert got[0]["user_name"] == "a\u0000b" and got[0]["referer"] == "r\u0001\u0000f"
    assert got[0]["agent"] == "ag\u0001\u0003ent"
    assert got[1]["target"] == "/\u0000" and got[1]["duration_us"] == 12


def test_log_file_gaps_brute_force(spark, odd):
    rows = pq.read_table(f"{odd}/access_log.parquet").to_pylist()
    first = {}
    for r in rows:
        k = (r["file_name"], r["byte_offset"])
        if k not in first or (r["received_at"], r["line"]) < (first[k]["received_at"], first[k]["line"]):
            first[k] = r
    by_file = defaultdict(list)
    for (f, o), r in first.items():
        by_file[f].append((o, o + len(r["line"].encode("utf-8")) + 1))
    want = {}
    for f, spans in by_file.items():
        spans.sort()
        gaps = sum(1 for (_, e), (o, _) in zip(spans, spans[1:]) if o > e)
        overlaps = sum(1 for (_, e), (o, _) in zip(spans, spans[1:]) if o < e)
        want[f] = (len(spans), spans[0][0], spans[-1][1], gaps, overlaps)
    got = {
        r["file_name"]: (r["lines"], r["first_offset"], r["end_offset"], r["gaps"], r["overlaps"])
        for r in A.log_file_gaps(read_table(spark, odd, "access_log")).collect()
    }
    assert got == want


def test_late_arrival_bands(reqs, expected):
    want = Counter()
    for e in expected.values():
        delay = (e["received_at"] - e["event_time"]).total_seconds()
        band = "under_1m" if delay < 60 else "1m_to_1h" if delay < 3600 else "1h_to_1d" if delay < 86400 else "over_1d"
        want[(e["event_time"].date(), band)] += 1
    got = {(r["event_date"], r["band"]): r["lines"] for r in A.late_arrival_report(reqs).collect()}
    assert got == dict(want)


def test_hourly_reports_do_not_depend_on_session_zone(spark, reqs):
    base = A.hourly_traffic(reqs).collect()
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        shifted = A.hourly_traffic(reqs).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert sorted(base) == sorted(shifted)
    assert all(r["hour"].minute == 0 and r["hour"].second == 0 for r in base)


def test_line_break_at_the_end_makes_a_line_invalid(spark):
    line = '1.2.3.4 - - [01/Jan/2023:00:00:00 +0000] "GET / HTTP/1.1" 200 5 "-" "x"'
    rows = [("f", i, dt.datetime(2023, 2, 2), line + end) for i, end in enumerate(("", "\r", "\n"))]
    raw = spark.createDataFrame(rows, "file_name string, byte_offset bigint, received_at timestamp_ntz, line string")
    assert [r["byte_offset"] for r in A.requests(raw).collect()] == [0]


GOOD_LINE = '10.0.0.1 - ann [01/Feb/2023:10:00:00 +0000] "GET /x HTTP/1.1" 200 5 "-" "-" 12'
RAW = "file_name string, byte_offset bigint, received_at timestamp_ntz, line string"


def test_invalid_line_received_again_next_day_is_quarantined_once(spark, tmp_path):
    # Made-up deliveries: one good and one broken line, both received on two days.
    days = [dt.datetime(2023, 2, 1, 23), dt.datetime(2023, 2, 2, 1)]
    raw = spark.createDataFrame([("f", i, day, line) for day in days for i, line in enumerate([GOOD_LINE, "broken"])], RAW)
    for day in [*days, *days]:
        A.daily_log_batch(spark, raw, str(tmp_path), day.date())
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == 1
    assert spark.read.parquet(f"{tmp_path}/requests").count() == 1


def test_one_large_day_is_written_as_several_files(spark, tmp_path):
    rows = spark.range(20_000).select(F.lit("f").alias("file_name"), F.col("id").alias("byte_offset"),
                                      F.lit(dt.datetime(2023, 2, 1)).cast("timestamp_ntz").alias("received_at"), F.lit(GOOD_LINE).alias("line"))
    # Sizes at which these few rows are a large partition.
    small = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k"}
    for name, value in small.items():
        spark.conf.set(name, value)
    try:
        A.write_requests(A.requests(rows.repartition(8)), str(tmp_path / "requests"))
    finally:
        for name in small:
            spark.conf.unset(name)
    assert len(list((tmp_path / "requests").glob("event_date=2023-02-01/*.parquet"))) > 1
