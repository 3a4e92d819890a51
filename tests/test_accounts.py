"""Account merge and history checked against sequential application of the change feed."""

import unicodedata
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from batchcraft.plans import accounts as AC
from batchcraft.sources.storage import current_version
from batchcraft.sources.tables import read_table

VALUES = ["user_name", "email", "display_name", "country", "reputation"]


def load(path):
    return pq.read_table(path).to_pylist()


def sequential_merge(snapshot, updates):
    state = {r["account_id"]: dict(r) for r in snapshot}
    changes = {u["change_seq"]: u for u in updates}
    for seq in sorted(changes):
        u = changes[seq]
        a = u["account_id"]
        if u["op"] == "D":
            state.pop(a, None)
            continue
        row = state.get(a)
        if row is None:
            row = {"account_id": a, "created_at": u["changed_at"], "birth_year": None}
            state[a] = row
        for c in VALUES:
            row[c] = u[c]
        row["last_modified_at"] = u["changed_at"]
    return state


def sequential_history(snapshot, updates):
    events = defaultdict(list)
    for r in snapshot:
        events[r["account_id"]].append((-1, "S", r["last_modified_at"], r))
    for u in {u["change_seq"]: u for u in updates}.values():
        events[u["account_id"]].append((u["change_seq"], u["op"], u["changed_at"], u))
    out = {}
    for a, evs in events.items():
        evs.sort(key=lambda e: e[0])
        version = 0
        for i, (seq, op, at, r) in enumerate(evs):
            if op == "D":
                continue
            version += 1
            nxt = evs[i + 1][2] if i + 1 < len(evs) else None
            out[(a, version)] = {**{c: r[c] for c in VALUES}, "valid_from": at, "valid_to": nxt}
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_merge_matches_sequential(spark, folder, tmp_path):
    import os

    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    snap = load(f"{base}/accounts.parquet")
    upd = load(f"{base}/account_updates.parquet")
    want = sequential_merge(snap, upd)
    got = AC.account_snapshot_merge(
        spark, read_table(spark, base, "accounts"), read_table(spark, base, "account_updates"), str(tmp_path / "acc")
    )
    rows = {r["account_id"]: r.asDict() for r in got.collect()}
    assert set(rows) == set(want)
    for a, w in want.items():
        for c in AC.ACCOUNT_COLUMNS:
            assert rows[a][c] == w[c], (a, c)
    # Applying the same changes again to the result changes nothing.
    again = AC.merge_changes(got, read_table(spark, base, "account_updates"))
    assert again.exceptAll(got).count() == 0 and got.exceptAll(again).count() == 0


def test_history_matches_sequential(spark, odd):
    snap = load(f"{odd}/accounts.parquet")
    upd = load(f"{odd}/account_updates.parquet")
    want = sequential_history(snap, upd)
    got = AC.account_history(read_table(spark, odd, "accounts"), read_table(spark, odd, "account_updates")).collect()
    rows = {(r["account_id"], r["version"]): r for r in got}
    assert set(rows) == set(want)
    for k, w in want.items():
        for c, v in w.items():
            assert rows[k][c] == v, (k, c)
        assert rows[k]["is_current"] == (w["valid_to"] is None)


def test_clean_counts_fixes(spark, odd):
    rows = AC.account_clean(read_table(spark, odd, "accounts")).collect()
    src = {r["account_id"]: r for r in load(f"{odd}/accounts.parquet")}
    for r in rows:
        s = src[r["account_id"]]
        email = (s["email"] or "").strip().lower() or None
        name = unicodedata.normalize("NFC", s["display_name"]).strip() if s["display_name"] is not None else None
        country = (s["country"] or "").strip().upper() or None
        birth = s["birth_year"] if s["birth_year"] is not None and 1900 < s["birth_year"] < 2015 else None
        assert (r["email"], r["display_name"] or None, r["country"], r["birth_year"]) == (email, name or None, country, birth)
        fixes = sum(a != b for a, b in [(email, s["email"]), (name or None, s["display_name"]),
                                         (country, s["country"]), (birth, s["birth_year"])])
        assert r["fixes"] == fixes


def test_readers_find_the_merged_accounts(spark, odd, tmp_path):
    out = str(tmp_path / "accounts")
    snapshot, updates = read_table(spark, odd, "accounts").dropDuplicates(["account_id"]), read_table(spark, odd, "account_updates")
    assert current_version(spark, out) is None
    AC.account_snapshot_merge(spark, snapshot, updates.limit(0), out)
    merged = AC.account_snapshot_merge(spark, snapshot, updates, out)
    current = spark.read.parquet(current_version(spark, out) + "/accounts")
    assert current.exceptAll(merged).count() == 0 and current.count() == merged.count()
