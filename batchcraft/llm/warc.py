"""Web archives: writing pages as WARC records and reading archives back.

Writing uses Spark's text writer with the record end as its line separator: a row is
one record, so tasks write archives in parallel and failed attempts leave nothing
behind. A long payload is cut into segments, as the standard has it: a first record and
continuation records that name it as their origin. Each record is thus bounded in size,
and with a maximum number of records per file, so is each archive. HTTP bodies are
framed as chunks.

Reading unpacks each archive in one task, groups continuation records by origin, orders
them by segment number, verifies the total length, and decodes the chunks.
"""

from __future__ import annotations

import gzip
import io
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchcraft.llm.corpus import read_corpus
from batchcraft.session import output_dir

RECORD_END = "\r\n\r\n"
SEGMENT_BYTES = 32 * 1024
CHUNK_BYTES = 8 * 1024
RECORDS_PER_FILE = 4096
MIN_REVISIT_BYTES = 100

_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_RECORDS = (
    "record_id string, record_type string, page_id bigint, payload_digest string, refers_to bigint, "
    "origin_id string, segment int, total_length bigint, block binary"
)


def _bytes(*parts: Column | str) -> Column:
    return F.concat(*(F.encode(F.lit(p) if isinstance(p, str) else p, "UTF-8") for p in parts))


def _pieces(data: Column, width: int) -> Column:
    """`data` cut into pieces of `width` bytes; no piece for no data."""
    count = F.ceil(F.octet_length(data) / F.lit(width)).cast("int")
    starts = F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.substring(data, i * width + 1, F.lit(width)))


def _chunked(payload: Column) -> Column:
    """The payload in HTTP chunks: each its length in hexadecimal, then its bytes."""
    frame = lambda piece: F.concat(_bytes(F.lower(F.hex(F.octet_length(piece))), "\r\n"), piece, _bytes("\r\n"))
    framed = F.transform(_pieces(payload, CHUNK_BYTES), frame)
    # Hexadecimal text is joined in linear time; adding to a growing value is not.
    joined = F.unhex(F.array_join(F.transform(framed, lambda piece: F.hex(piece)), ""))
    return F.concat(joined, _bytes("0\r\n\r\n"))


def page_records(pages: DataFrame) -> DataFrame:
    """Pages with payload_digest, record_type and refers_to.

    Of pages with equal payloads of at least 100 bytes, those with the smallest page_id
    are responses and the others revisit it. Smaller payloads are responses, and so are
    pages whose id is null.
    """
    payload = F.encode(F.coalesce(F.col("html"), F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("payload_digest"))
    repeated = (
        rows.filter(F.octet_length("payload") >= MIN_REVISIT_BYTES)
        .groupBy("payload_digest")
        .agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id"))
        .filter("first_id < last_id")
        .select("payload_digest", "first_id")
    )
    refers_to = F.when(F.col("page_id") > F.col("first_id"), F.col("first_id"))
    return rows.join(repeated, "payload_digest", "left").select(
        "page_id",
        "url",
        "payload",
        "payload_digest",
        F.when(refers_to.isNull(), F.lit("response")).otherwise(F.lit("revisit")).alias("record_type"),
        refers_to.alias("refers_to"),
    )


def write_archives(records: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write rows of `page_records` as gzipped WARC archives under the new folder `path`.

    A revisit holds the response's headers only; its payload is that of the response
    whose payload digest it repeats. The URL and id of a page may be null.
    """
    revisit = F.col("record_type") == "revisit"
    block = F.when(revisit, _bytes(_HTTP_HEAD)).otherwise(F.concat(_bytes(_HTTP_HEAD), _chunked(F.col("payload"))))
    # Random ids, since rows may repeat. They are drawn where a record is written, and
    # nothing else refers to them but the record's own segments.
    named = records.select("*", F.uuid().alias("id"), block.alias("block"))
    parts = named.select(
        *(c for c in named.columns if c not in ("block", "payload")),
        F.octet_length("block").alias("total"),
        F.posexplode(_pieces(F.col("block"), segment_bytes)).alias("number", "piece"),
    ).withColumn("segments", F.ceil(F.col("total") / F.lit(segment_bytes)))
    field = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))
    first, last = F.col("number") == 0, F.col("number") + 1 == F.col("segments")
    own_id = F.when(first, F.col("id")).otherwise(F.uuid())
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        field("WARC-Type", F.when(first, F.col("record_type")).otherwise(F.lit("continuation"))),
        field("WARC-Record-ID", F.concat(F.lit("<urn:uuid:"), own_id, F.lit(">"))),
        field("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        field("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("payload_digest"))),
        field("X-Page-ID", F.when(first, F.col("page_id"))),
        field("X-Refers-To-Page-ID", F.when(first, F.col("refers_to"))),
        field("WARC-Segment-Number", F.when(F.col("segments") > 1, F.col("number") + 1)),
        field("WARC-Segment-Origin-ID", F.when(~first, F.concat(F.lit("<urn:uuid:"), F.col("id"), F.lit(">")))),
        field("WARC-Segment-Total-Length", F.when(~first & last, F.col("total"))),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        field("Content-Length", F.octet_length("piece")),
        F.lit("\r\n"),
    )
    (
        parts.select(F.concat(F.encode(head, "UTF-8"), F.col("piece")).cast("string").alias("value"))
        .write.option("lineSep", RECORD_END)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
        .text(path)
    )


def parse_archive(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, by lower-case name, and block of each record of an unpacked archive."""
    while version := archive.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {version[:40]!r}")
        fields = {}
        while (line := archive.readline().decode("utf-8").rstrip("\r\n")):
            name, _, value = line.partition(":")
            fields[name.lower()] = value.strip()
        length = int(fields["content-length"])
        block = archive.read(length)
        if len(block) < length:
            raise ValueError("an archive ends within a record")
        yield fields, block


def http_payload(block: bytes) -> bytes:
    """The body of an HTTP response, with chunked transfer framing removed."""
    head, _, body = block.partition(b"\r\n\r\n")
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    parts, at = [], 0
    while True:
        line_end = body.index(b"\r\n", at)
        size = int(body[at:line_end].partition(b";")[0], 16)
        at = line_end + 2
        if not size:
            return b"".join(parts)
        if body[at + size : at + size + 2] != b"\r\n":
            raise ValueError("a chunk does not end where its length says")
        parts.append(body[at : at + size])
        at += size + 2


def _read_records(files: Iterator[pd.DataFrame], segmented: bool) -> Iterator[pd.DataFrame]:
    """Rows of whole records with their payloads, or of segments with their blocks."""
    columns = [c.split()[0] for c in _RECORDS.split(", ")]
    number = lambda text: int(text) if text else None
    for batch in files:
        for content in batch["content"]:
            rows, held = [], 0
            for fields, block in parse_archive(gzip.GzipFile(fileobj=io.BytesIO(content))):
                segment = number(fields.get("warc-segment-number"))
                if (segment is not None) != segmented:
                    continue
                own_id, kind = fields["warc-record-id"], fields["warc-type"]
                if not segmented:
                    block = b"" if kind == "revisit" else http_payload(block)
                rows.append(
                    (
                        own_id,
                        kind,
                        number(fields.get("x-page-id")),
                        fields.get("warc-payload-digest", "").removeprefix("sha256:") or None,
                        number(fields.get("x-refers-to-page-id")),
                        fields.get("warc-segment-origin-id", own_id),
                        segment,
                        number(fields.get("warc-segment-total-length")),
                        block,
                    )
                )
                held += len(block)
                if held > 8 << 20:
                    yield pd.DataFrame(rows, columns=columns, dtype=object)
                    rows, held = [], 0
            if rows:
                yield pd.DataFrame(rows, columns=columns, dtype=object)


def _decoded(blocks: pd.Series) -> pd.Series:
    return blocks.map(http_payload)


def reassembled(segments: DataFrame) -> DataFrame:
    """Whole records from segment rows, with their payloads.

    Segments are grouped by origin and ordered by number. The numbers must run from 1
    without a gap and the lengths add up to the stated total, or the job fails. A
    segment delivered twice counts once.
    """
    part = F.struct("segment", "block", "record_type", "page_id", "payload_digest", "refers_to", "total_length")
    grouped = segments.dropDuplicates(["origin_id", "segment"]).groupBy("origin_id").agg(F.sort_array(F.collect_list(part)).alias("parts"))
    length = F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + F.octet_length(p["block"]))
    whole = (F.element_at("parts", -1)["segment"] == F.size("parts")) & (F.element_at("parts", -1)["total_length"] == length)
    block = F.unhex(F.array_join(F.transform("parts", lambda p: F.hex(p["block"])), ""))
    failure = F.raise_error(F.concat(F.lit("segments are missing of record "), F.col("origin_id"))).cast("binary")
    first = F.element_at("parts", 1)
    return grouped.select(
        first["record_type"].alias("record_type"),
        first["page_id"].alias("page_id"),
        first["payload_digest"].alias("payload_digest"),
        first["refers_to"].alias("refers_to"),
        F.pandas_udf(_decoded, "binary")(F.when(F.coalesce(whole, F.lit(False)), block).otherwise(failure)).alias("payload"),
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """(record_type, page_id, payload_digest, refers_to, payload) of the archives in a folder.

    A revisit's payload is empty here; its digest names that of a response.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    whole = files.mapInPandas(lambda batches: _read_records(batches, False), _RECORDS)
    segments = files.mapInPandas(lambda batches: _read_records(batches, True), _RECORDS)
    columns = ("record_type", "page_id", "payload_digest", "refers_to")
    return whole.select(*columns, F.col("block").alias("payload")).unionByName(reassembled(segments))


def archive_report(records: DataFrame) -> DataFrame:
    """One row per archived page: page_id, payload_bytes, payload_digest, record_type, refers_to.

    Lengths and digests are computed from the payloads read; those of a revisit come
    from the response with the digest that it names.
    """
    read = records.select(
        "*", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("read_digest")
    ).drop("payload")
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    responses = read.filter("record_type = 'response'").withColumn("payload_digest", F.col("read_digest"))
    revisits = read.filter("record_type = 'revisit'").drop("payload_bytes", "read_digest")
    found = responses.groupBy("payload_digest").agg(F.max("payload_bytes").alias("payload_bytes"))
    return responses.select(*columns).unionByName(revisits.join(found, "payload_digest", "left").select(*columns))


def archive_pages(pages: DataFrame, path: str | None = None) -> DataFrame:
    """Write pages to archives in a new folder, read them back, and report on each page.

    Null html is an empty payload; rows may repeat; an empty table gives no rows;
    columns other than page_id, url and html are not used.
    """
    path = path or output_dir(pages.sparkSession, f"warc-{uuid.uuid4().hex[:8]}")
    write_archives(page_records(pages), path)
    return archive_report(read_archives(pages.sparkSession, path))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all crawled pages and report what the archives hold."""
    return archive_pages(read_corpus(spark, tables_dir, "pages"))
