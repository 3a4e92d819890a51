"""Visits open at once, crawlers' visits and failed logins, checked against sequential scans."""

import datetime as dt
from collections import defaultdict

import pytest

from batchcraft.plans import visits as V
from batchcraft.plans.access_log import load_requests, requests, sessionize_visits
from batchcraft.sources.tables import SCHEMAS

HALF_HOUR = dt.timedelta(minutes=30)


@pytest.fixture(scope="module")
def reqs(spark, sf001):
    return load_requests(spark, sf001).cache()


@pytest.fixture(scope="module")
def by_client(reqs):
    clients = defaultdict(list)
    for r in reqs.collect():
        clients[r["client_ip"]].append(r)
    for rows in clients.values():
        rows.sort(key=lambda r: (r["event_time"], r["file_name"], r["byte_offset"]))
    return clients


def open_sessions_by_day(sessions):
    """Every day's peak by counting the open sessions at every instant at which one starts."""
    days = defaultdict(list)
    for start, end in sessions:
        day = start.date()
        while day <= end.date():
            days[day].append((max(start, dt.datetime.combine(day, dt.time())), end))
            day += dt.timedelta(days=1)
    out = {}
    for day, spans in days.items():
        counts = {at: sum(s <= at <= e for s, e in spans) for at, _ in spans}
        peak = max(counts.values())
        out[day] = (len(spans), peak, min(at for at, n in counts.items() if n == peak))
    return out


def test_concurrent_visits_match_a_scan(reqs):
    sessions = sessionize_visits(reqs)
    want = open_sessions_by_day([(r["session_start"], r["session_end"]) for r in sessions.collect()])
    got = {r["day"]: (r["visits"], r["peak"], r["peak_at"]) for r in V.concurrent_visits_peak(sessions).collect()}
    assert got == want


def test_concurrent_visits_at_midnight_and_touching_ends(spark):
    t = lambda day, hour, minute=0: dt.datetime(2024, 5, day, hour, minute)
    spans = [(t(1, 23), t(3, 0)), (t(1, 22), t(1, 23)), (t(2, 5), t(2, 5)), (t(2, 5), t(2, 6)), (t(3, 0), t(3, 1))]
    sessions = spark.createDataFrame(spans, "session_start timestamp_ntz, session_end timestamp_ntz")
    got = {r["day"].day: (r["visits"], r["peak"], r["peak_at"]) for r in V.concurrent_visits_peak(sessions).collect()}
    assert got == {1: (2, 2, t(1, 23)), 2: (3, 3, t(2, 5)), 3: (2, 2, t(3, 0))}
    assert V.concurrent_visits_peak(sessions.limit(0)).count() == 0


def test_bot_sessions_match_a_scan(reqs, by_client):
    want = defaultdict(lambda: [0, set(), 0, 0])
    for client, rows in by_client.items():
        sessions = []
        for r in rows:
            if not sessions or r["event_time"] - sessions[-1][-1]["event_time"] > HALF_HOUR:
                sessions.append([])
            sessions[-1].append(r)
        for session in sessions:
            pages = defaultdict(int)
            for r in session:
                path = r["target"] and r["target"].split("?")[0]
                if path is not None and not path.startswith("/static/") and path != "/favicon.ico":
                    pages[r["event_time"].replace(second=0)] += 1
            if any(name in (r["agent"] or "").lower() for r in session for name in ("bot", "crawler", "spider")):
                kind = "declared"
            elif max(pages.values(), default=0) >= 5:
                kind = "undeclared"
            else:
                continue
            total = want[session[0]["event_time"].date(), kind]
            total[0] += 1
            total[1].add(client)
            total[2] += len(session)
            total[3] += sum(pages.values())
    got = {(r["day"], r["kind"]): (r["sessions"], r["clients"], r["hits"], r["pages"]) for r in V.bot_sessions(reqs).collect()}
    assert got == {key: (n, len(clients), hits, pages) for key, (n, clients, hits, pages) in want.items()}


REQUEST = "client_ip string, event_time timestamp_ntz, file_name string, byte_offset bigint, target string, agent string"


def test_bot_sessions_of_odd_rows(spark):
    # Made-up requests: pauses at the limit, a session past midnight, and rows without a client, time, target or agent.
    t = lambda hour, minute, second=0, day=1: dt.datetime(2024, 5, day, hour, minute, second)
    times = {
        "10.0.0.1": [(t(23, 29, 59), "/a", "a Spider"), (t(23, 59, 59), "/a", None), (t(0, 29, 59, 2), None, None), (t(1, 0, 0, 2), "/a", None)],
        "10.0.0.2": [(t(9, 59, 50 + i), "/a?x", "-") for i in range(5)] + [(t(10, 0), "/static/a", None)],
        "10.0.0.3": [(t(9, 59, 57 + i), "/a", "-") for i in range(3)] + [(t(10, 0, i), "/a", "-") for i in range(3)],
        None: [(t(5, 0, i), "/a", "bot") for i in range(6)],
        "10.0.0.4": [(None, "/a", "bot")] * 6,
    }
    rows = [(client, at, "log", i, target, agent) for client, some in times.items() for i, (at, target, agent) in enumerate(some)]
    got = lambda rows: {tuple(r) for r in V.bot_sessions(spark.createDataFrame(rows, REQUEST)).collect()}
    day = dt.date(2024, 5, 1)
    assert got(rows) == {(day, "declared", 1, 1, 3, 2), (day, "undeclared", 1, 1, 6, 5)}
    assert got(rows[:4] * 2) == {(day, "declared", 1, 1, 6, 4)}
    assert got([]) == set()


def test_bot_sessions_parse_each_line_once(spark):
    lines = spark.createDataFrame([], SCHEMAS["access_log"])
    plan = V.bot_sessions(requests(lines.repartition(2)))._jdf.queryExecution().executedPlan().toString()
    assert sum("Generate" in step for step in plan.splitlines()) == 1 and "Join" not in plan


def login_runs(by_client):
    out = {}
    for client, rows in by_client.items():
        run, previous = 0, None
        for r in rows:
            if r["method"] != "POST" or (r["target"] or "").split("?")[0] != "/users/login" or r["status"] not in (401, 302):
                continue
            follows = previous is not None and previous["status"] == 401 and r["event_time"] - previous["event_time"] <= HALF_HOUR
            if r["status"] == 401:
                if not follows:
                    run += 1
                    out[client, run] = [r["event_time"], None, 0, None, None]
                out[client, run][1] = r["event_time"]
                out[client, run][2] += 1
            elif follows:
                out[client, run][3:] = [r["event_time"], r["user_name"]]
            previous = r
    return {key: tuple(value) for key, value in out.items()}


def found_runs(df):
    columns = ["started_at", "ended_at", "failures", "succeeded_at", "user_name"]
    return {(r["client_ip"], r["run"]): tuple(r[c] for c in columns) for r in df.collect()}


def test_login_runs_match_a_scan(reqs, by_client):
    want = login_runs(by_client)
    assert want
    assert found_runs(V.login_attack_patterns(reqs)) == want


def test_login_runs_of_one_busy_client(spark):
    # Made-up logins of one client over several days, with pauses around the limit and past midnight.
    pauses = [1, 1800, 1801, 5, 40000, 1799, 0, 90000, 1800, 1800]
    at, rows = dt.datetime(2024, 5, 1, 23, 40), []
    for i in range(400):
        at += dt.timedelta(seconds=pauses[i * 7 % 10])
        status = 302 if i % 5 == 3 else 401
        rows.append(("10.0.0.1", at, "log", i, "POST", "/users/login?next=/", status, f"user{i}" if status == 302 else None))
    schema = "client_ip string, event_time timestamp_ntz, file_name string, byte_offset bigint, method string, target string, status int, user_name string"
    df = spark.createDataFrame(rows, schema)
    assert found_runs(V.login_attack_patterns(df.repartition(7))) == login_runs({"10.0.0.1": df.collect()})
