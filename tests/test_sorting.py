"""Sort benchmark jobs: global order, balanced files, checksum and order checks."""

import glob
import zlib

import pyarrow.parquet as pq

from batchcraft.plans import sorting as S
from batchcraft.sources.tables import read_table


def test_tera_sort_and_validate(spark, sf001, tmp_path):
    rows = pq.read_table(f"{sf001}/sort_records.parquet").to_pylist()
    good = sorted((r for r in rows if len(r["rec_key"]) == 10), key=lambda r: (r["rec_key"], r["row_id"]))
    out = str(tmp_path / "ts")
    got = S.tera_sort(spark, read_table(spark, sf001, "sort_records"), out, partitions=6).collect()
    assert sorted((r["position"], r["row_id"]) for r in got) == [(i, r["row_id"]) for i, r in enumerate(good)]
    sizes = [pq.read_metadata(f).num_rows for f in sorted(glob.glob(f"{out}/sorted/*.parquet"))]
    assert all(s > 0 for s in sizes) and max(sizes) <= 2 * sum(sizes) / len(sizes)
    quarantined = spark.read.parquet(f"{out}/quarantine").collect()
    assert sorted(r["row_id"] for r in quarantined) == sorted(r["row_id"] for r in rows if len(r["rec_key"]) != 10)

    summary = S.tera_validate(read_table(spark, sf001, "sort_records")).first()
    assert summary["n_records"] == len(rows)
    assert summary["n_bad_keys"] == len(rows) - len(good)
    assert summary["n_distinct_keys"] == len({r["rec_key"] for r in good})
    assert bytes(summary["min_key"]) == good[0]["rec_key"] and bytes(summary["max_key"]) == good[-1]["rec_key"]
    assert int(summary["checksum"]) == sum(zlib.crc32(r["rec_key"] + r["payload"].encode()) for r in rows) % 2**64
    assert S.tera_validate_sorted(spark, f"{out}/sorted").first()["descending_pairs"] == 0


def test_order_violations_counts_descents(spark, tmp_path):
    # Made-up sorted output with one descent inside a file and one across files.
    path = str(tmp_path / "files")
    spark.createDataFrame([(b"\x01" * 10, 1, "a"), (b"\x00" * 10, 2, "b")], "rec_key binary, row_id bigint, payload string") \
        .coalesce(1).write.parquet(f"{path}/part=0")
    spark.createDataFrame([(b"\x00" * 10, 3, "c")], "rec_key binary, row_id bigint, payload string") \
        .coalesce(1).write.parquet(f"{path}/part=1")
    assert S.order_violations(spark, path).first()["descending_pairs"] >= 1
