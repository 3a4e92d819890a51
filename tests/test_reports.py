"""Reports over requests, readings and posts, checked against plain Python over the same rows."""

import itertools
import math
import re
import statistics
from collections import Counter, defaultdict
from urllib.parse import unquote_to_bytes

import pytest

from batchcraft.plans import access_log as A
from batchcraft.plans import forum, weather
from batchcraft.sources.tables import distinct_posts, read_table

CRAWLER = re.compile("bot|crawler|spider", re.IGNORECASE)


@pytest.fixture(scope="module")
def reqs(spark, odd):
    return A.load_requests(spark, odd).cache()


@pytest.fixture(scope="module")
def rows(reqs):
    return reqs.collect()


@pytest.fixture(scope="module")
def posts(spark, odd):
    return distinct_posts(spark, odd).cache()


def groups(rows, key):
    out = defaultdict(list)
    for row in rows:
        if (k := key(row)) is not None:
            out[k].append(row)
    return out


def keyed(df, *keys):
    """Rows as {key: the other columns}; fails on repeated keys."""
    rows = df.collect()
    out = {tuple(r[k] for k in keys): tuple(r[c] for c in df.columns if c not in keys) for r in rows}
    assert len(out) == len(rows)
    return out


def crawler(row):
    return bool(CRAWLER.search(row["agent"] or ""))


def test_referrer_hosts(reqs, rows):
    def host(row):
        found = re.match(r"https?://(?:[^/?#]*@)?([^/?#@:]+)(?::\d*)?(?:[/?#]|$)", row["referer"] or "", re.IGNORECASE)
        return found.group(1).lower() if found and found.group(1).lower() != A.SITE_HOST else None

    want = {(h,): (len(g), len({r["client_ip"] for r in g}), min(r["event_time"] for r in g)) for h, g in groups(rows, host).items()}
    assert keyed(A.referrer_hosts(reqs), "host") == want


def test_error_spikes_hourly(reqs, rows):
    want = {}
    for hour, group in groups(rows, lambda r: r["event_time"].replace(minute=0, second=0)).items():
        errors = sum(500 <= r["status"] <= 599 for r in group)
        if len(group) >= 5 and errors / len(group) >= 0.05:
            want[hour,] = (len(group), errors, pytest.approx(errors / len(group)))
    assert want and keyed(A.error_spikes_hourly(reqs, 5, 0.05), "hour") == want


def test_crawler_share_daily(reqs, rows):
    want = {}
    for day, group in groups(rows, lambda r: r["event_date"]).items():
        clients = [r["client_ip"] for r in group if crawler(r)]
        want[day,] = (len(group), len(clients), pytest.approx(len(clients) / len(group)), len(set(clients)))
    assert keyed(A.crawler_share_daily(reqs), "event_date") == want


def test_top_clients_by_bytes(reqs, rows):
    totals = [(-sum(r["bytes"] or 0 for r in g), ip, len(g)) for ip, g in groups(rows, lambda r: r["client_ip"]).items()]
    want = {(rank,): (ip, -total, hits) for rank, (total, ip, hits) in enumerate(sorted(totals)[:100], 1)}
    assert keyed(A.top_clients_by_bytes(reqs), "rank") == want


def test_response_size_quantiles_stay_within_their_rank_error(reqs, rows):
    sizes = groups([r for r in rows if r["bytes"] is not None], lambda r: r["status"])
    got = keyed(A.response_size_quantiles_approx(reqs), "status")
    assert set(got) == {(s,) for s in sizes}
    for (status,), (n, *values) in got.items():
        own = [r["bytes"] for r in sizes[status]]
        assert n == len(own)
        for q, value in zip((0.5, 0.9, 0.99), values, strict=True):
            assert value in own
            assert sum(b < value for b in own) <= (q + 0.01) * n and sum(b <= value for b in own) >= (q - 0.01) * n


def test_monthly_visitors_are_near_the_exact_count(reqs, rows):
    got = keyed(A.monthly_visitors_approx(A.daily_visitor_sketches(reqs)), "month")
    months = groups(rows, lambda r: r["event_date"].replace(day=1))
    assert got == {(m,): (pytest.approx(len({r["client_ip"] for r in g}), rel=0.03),) for m, g in months.items()}


def test_question_views(reqs, rows, posts):
    questions = {r["post_id"]: r for r in posts.collect() if r["post_type"] == "question"}

    def viewed(row):
        found = re.fullmatch(r"/questions/([0-9]+)(?:/[^/]*)?", (row["target"] or "").split("?")[0])
        wanted = found and row["method"] == "GET" and row["status"] == 200 and int(found.group(1)) in questions
        return int(found.group(1)) if wanted else None

    want = {
        (q,): ((questions[q]["title"] or "").strip() or questions[q]["title"], questions[q]["tags"], len(g), len({r["client_ip"] for r in g}), sum(map(crawler, g)))
        for q, g in groups(rows, viewed).items()
    }
    assert want and keyed(A.question_views(reqs, posts), "post_id") == want


def test_logged_in_activity_by_country(spark, odd, reqs, rows):
    accounts = read_table(spark, odd, "accounts")
    countries = {r["user_name"]: (r["country"] or "").strip().upper() or "UNKNOWN" for r in accounts.collect()}
    month = lambda r: r["user_name"] and (countries.get(r["user_name"], "UNMATCHED"), r["event_date"].replace(day=1))
    want = {key: (len(g), len({r["user_name"] for r in g})) for key, g in groups(rows, month).items()}
    assert keyed(A.logged_in_activity_by_country(reqs, accounts), "country", "month") == want


def test_search_terms(reqs, rows):
    searches, occurrences = Counter(), Counter()
    for row in rows:
        path, _, query = (row["target"] or "").partition("?")
        values = [p[2:] for p in query.split("#")[0].split("&") if p == "q" or p.startswith("q=")]
        if path != "/search" or not values or re.search("%(?![0-9A-Fa-f]{2})", values[0]):
            continue
        try:
            text = unquote_to_bytes(values[0].replace("+", " ")).decode()
        except UnicodeDecodeError:
            continue
        terms = re.findall(r"[^\W_]+", text.lower())
        searches.update(set(terms))
        occurrences.update(terms)
    assert searches and keyed(A.search_terms(reqs), "term") == {(t,): (n, occurrences[t]) for t, n in searches.items()}


@pytest.fixture(scope="module")
def weather_raw(spark, odd):
    return read_table(spark, odd, "weather_records").cache()


@pytest.fixture(scope="module")
def readings(weather_raw):
    return weather.readings(weather_raw).collect()


def test_monthly_mean_temperature(weather_raw, readings):
    months = groups(readings, lambda r: (r["station_id"], r["observed_at"].year, r["observed_at"].month))
    want = {key: (pytest.approx(statistics.fmean(r["air_temp_c"] for r in g)), len(g)) for key, g in months.items()}
    assert keyed(weather.monthly_mean_temperature(weather_raw), "station_id", "year", "month") == want


def test_temperature_anomalies(weather_raw, readings):
    want = {}
    for group in groups(readings, lambda r: (r["station_id"], r["observed_at"].month)).values():
        temps = [r["air_temp_c"] for r in group]
        mean, spread = statistics.fmean(temps), statistics.pstdev(temps)
        for r in group:
            if len(group) >= 4 and spread > 0 and abs(r["air_temp_c"] - mean) > 1.5 * spread:
                want[r["source_file"], r["line_no"]] = (r["station_id"], r["observed_at"], r["air_temp_c"], pytest.approx(mean), pytest.approx(spread))
    assert want and keyed(weather.temperature_anomalies(weather_raw, 4, 1.5), "source_file", "line_no") == want


def test_station_coverage_and_record_highs(spark, odd, weather_raw, readings):
    table = read_table(spark, odd, "stations")
    stations = {r["station_id"]: r for r in table.collect()}
    observed = groups(weather.observations(weather_raw).collect(), lambda r: r["station_id"])
    want = {}
    for name, station in stations.items():
        times = [r["observed_at"] for r in observed.get(name, [])]
        outside = sum(not station["begin_date"] <= t.date() <= station["end_date"] for t in times)
        want[name,] = (min(times, default=None), max(times, default=None), len({t.date() for t in times}), outside)
    assert keyed(weather.station_coverage(weather_raw, table), "station_id") == want

    country = lambda r: (stations[r["station_id"]]["country"] if r["station_id"] in stations else "UNKNOWN", r["observed_at"].year)
    highs = {}
    for key, group in groups(readings, country).items():
        top = max(r["air_temp_c"] for r in group)
        highs[key] = (top, sorted({r["station_id"] for r in group if r["air_temp_c"] == top}))
    assert keyed(weather.record_highs_by_country(weather_raw, table), "country", "year") == highs


def tag_names(tags):
    return list(dict.fromkeys(t.lower() for t in re.findall("<([^<>]*)>", tags or "")))


def test_forum_posts_ingest(spark, odd, posts, tmp_path):
    table = forum.forum_posts_ingest(spark, read_table(spark, odd, "forum_posts"), str(tmp_path / "forum"))
    accepted = {
        r["post_id"]: (tag_names(r["tags"]), r["title"] and r["title"].strip(), r["created_at"].date().replace(day=1), r["body"])
        for r in posts.collect()
        if r["post_type"] in ("question", "answer", "tag_wiki")
        and not (r["post_type"] == "answer" and r["parent_id"] is None)
        and not (r["post_type"] == "question" and not (r["title"] or "").strip())
    }
    assert {(k,): v for k, v in accepted.items()} == keyed(table.select("post_id", "tag_list", "title", "created_month", "body"), "post_id")
    rejected = {r["post_id"] for r in spark.read.parquet(str(tmp_path / "forum" / "quarantine")).collect()}
    assert rejected == {r["post_id"] for r in posts.collect()} - set(accepted)


def test_frequent_tag_sets(posts):
    baskets = [sorted(tag_names(r["tags"])) for r in posts.collect() if r["post_type"] == "question"]
    support = Counter(s for tags in baskets for size in (2, 3) for s in itertools.combinations(tags, size))
    least = max(2, math.ceil(0.001 * len(baskets)))
    got = {tuple(r["tags"]): (r["size"], r["support"]) for r in forum.frequent_tag_sets(posts).collect()}
    assert got == {s: (len(s), n) for s, n in support.items() if n >= least}


def test_orphan_references(spark, odd, posts):
    accounts = read_table(spark, odd, "accounts")
    known = {r["account_id"] for r in accounts.collect()}
    rows = {r["post_id"]: r for r in posts.collect()}
    want = {}
    for post_id, r in rows.items():
        parent, accepted = rows.get(r["parent_id"]), rows.get(r["accepted_answer_id"])
        if r["post_type"] == "answer" and (parent is None or parent["post_type"] != "question"):
            want[post_id, "missing_parent"] = (r["parent_id"],)
        if r["post_type"] == "question" and r["accepted_answer_id"] is not None:
            if accepted is None or accepted["post_type"] != "answer" or accepted["parent_id"] != post_id:
                want[post_id, "missing_accepted"] = (r["accepted_answer_id"],)
        if r["owner_id"] is not None and r["owner_id"] not in known:
            want[post_id, "missing_owner"] = (r["owner_id"],)
    assert want and keyed(forum.orphan_references(posts, accounts), "post_id", "problem") == want
