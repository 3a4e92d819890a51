"""Alignment of two tokenizers: which of their tokens cover the same bytes, and how often.

Texts are encoded by a byte-level BPE vocabulary (side A) and by a sentencepiece model (side B).
All work on tokens is done in Arrow, a few megabytes of text at a time: the token lists are
flattened with the documents they come from, token lengths are summed up within each document,
and a hash join on document and end finds where both sides end a token. Each row of that join is
the stretch of bytes up to an end of either side, which is just where one token of A overlaps one of B.

How many documents hold a pair of tokens is counted within each block first. Spark adds the
counts up and sends each block the totals of its own pairs, so that neither texts nor all pairs
of the corpus have to fit anywhere. A block's tokens are kept in a table in the shared folder.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchcraft.llm.corpus import read_corpus
from batchcraft.llm.shingles import row_blocks, text_buffers
from batchcraft.session import output_dir

BLOCK_BYTES = 1 << 22
A_FILE, B_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
PAIR = 1 << 32  # a pair of tokens is a * PAIR + b
# How byte-level BPE splits text before it merges bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LONG_SPACE = re.compile(r"\s{5000}")


class Encoders(NamedTuple):
    """Both tokenizers, and the bytes of each of their tokens by id.

    `fast_a` gives the same tokens as `a` in a quarter of the time, but can't take very long runs of white space.
    """

    a: object
    fast_a: object
    b: object
    a_bytes: pa.Array
    b_bytes: pa.Array

    def encode(self, texts: list[str]) -> tuple[pa.Array, pa.Array]:
        """Token lists of a blank and the text, for both sides."""
        a = [self._tokens_a(" " + text) for text in texts]
        offsets = np.cumsum([0, *map(len, a)], dtype=np.int32)
        ids = np.concatenate([np.zeros(0, np.int64), *a])
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids)), pa.array(self.b.encode(texts, num_threads=1), pa.list_(pa.int64()))

    def _tokens_a(self, text: str) -> np.ndarray:
        if LONG_SPACE.search(text):
            return np.array(self.a.encode(text, add_special_tokens=False).ids, np.int64)
        return self.fast_a.encode_to_numpy(text, disallowed_special=())


def _byte_level_bytes(vocabulary: dict[str, int]) -> pa.Array:
    """Byte-level vocabularies write printable Latin-1 characters as such and the other bytes, in order, from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    value = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}
    found: list[bytes | None] = [None] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        found[i] = bytes(value[c] for c in token) if all(c in value for c in token) else token.encode()
    return pa.array(found, pa.large_binary())


def _piece_bytes(model) -> pa.Array:
    def content(i: int) -> bytes:
        piece = model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()

    return pa.array([content(i) for i in range(model.get_piece_size())], pa.large_binary())


@functools.cache
def load_encoders(folder: str) -> Encoders:
    """The tokenizers of a folder that every worker can read; loaded once in each process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker on each core
    import sentencepiece
    import tiktoken
    from tokenizers import Tokenizer

    path = os.path.join(folder, A_FILE)
    a = Tokenizer.from_file(path)
    a.encode_special_tokens = True  # their strings in a text are text
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, B_FILE))
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    a_bytes = _byte_level_bytes(vocabulary)
    ranks = {content: i for i, content in enumerate(a_bytes.to_pylist())}  # ids are in the order of the merges
    fast_a = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
    return Encoders(a, fast_a, b, a_bytes, _piece_bytes(b))


def _row_bounds(lists: pa.Array) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))]).astype(np.int64)


def _content(lists: pa.Array, token_bytes: pa.Array) -> pa.Array:
    """The joined bytes of each row's tokens."""
    joined = token_bytes.take(pc.list_flatten(lists))
    _, offsets, data = joined.buffers()
    ends = np.frombuffer(offsets, np.int64)[: len(joined) + 1][_row_bounds(lists)]
    return pa.Array.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(ends), data])


def _token_ends(lists: pa.Array, token_bytes: pa.Array, width: int, name: str) -> pa.Table:
    """(at, id): each token, with its row times `width` and the bytes of the row up to its end as one key."""
    ids, docs = pc.list_flatten(lists), pc.list_parent_indices(lists).cast(pa.int64())
    total = pc.cumulative_sum(pc.binary_length(token_bytes.take(ids)))
    before = np.concatenate([[0], total.to_numpy()])[_row_bounds(lists)[:-1]]
    starts = pa.array(np.arange(len(lists)) * width - before)
    return pa.table({"at": pc.add(total, starts.take(docs)), name: ids})


def align(texts: pa.Array, encoders: Encoders) -> tuple[np.ndarray, pa.Table]:
    """The rows that both sides can encode, and their links (doc, end, a, b, closes) by document and place.

    A link is a stretch of bytes up to `end` that lies in token `a` and in token `b`. `doc` counts the rows
    that are encoded. `closes` tells links at whose end both tokens end. Null and empty texts, and
    those whose tokens do not give back the text after a blank, are not encoded.
    """
    rows = np.flatnonzero(pc.fill_null(pc.greater(pc.binary_length(texts), 0), False).to_numpy(zero_copy_only=False))
    texts = texts.take(pa.array(rows))
    a, b = encoders.encode(texts.to_pylist())
    expected = pc.binary_join_element_wise(pa.scalar("", texts.type), texts, " ").cast(pa.large_binary())
    same = pc.and_(pc.equal(_content(a, encoders.a_bytes), expected), pc.equal(_content(b, encoders.b_bytes), expected))
    rows, a, b = rows[same.to_numpy(zero_copy_only=False)], a.filter(same), b.filter(same)
    width = (pc.max(pc.binary_length(expected)).as_py() or 0) + 1
    ends = _token_ends(a, encoders.a_bytes, width, "a").join(
        _token_ends(b, encoders.b_bytes, width, "b"), "at", join_type="full outer", use_threads=False
    )
    ends = ends.take(pc.sort_indices(ends["at"])).combine_chunks()
    doc, end = np.divmod(ends["at"].to_numpy(), width)
    closes = pc.and_(ends["a"].is_valid(), ends["b"].is_valid())
    # A stretch lies in the tokens that end there or next. A text's last end is one of both sides.
    filled = {side: pc.fill_null_backward(ends[side]) for side in ("a", "b")}
    starts = {f"ends_{side}": ends[side].is_valid() for side in ("a", "b")}
    return rows, pa.table({"doc": doc, "end": end, **filled, "closes": closes, **starts})


class Groups(NamedTuple):
    """Shortest runs of bytes at whose ends both sides end a token, with the tokens of each side."""

    doc: np.ndarray
    end: np.ndarray
    a: pa.Array
    b: pa.Array


def token_groups(links: pa.Table) -> Groups:
    closes = links["closes"].to_numpy()
    last = np.flatnonzero(closes)
    sides = []
    for side in ("a", "b"):
        own = links[f"ends_{side}"].to_numpy()
        offsets = np.concatenate([[0], np.cumsum(own)[last]]).astype(np.int32)
        sides.append(pa.ListArray.from_arrays(pa.array(offsets), links[side].filter(links[f"ends_{side}"]).combine_chunks()))
    return Groups(links["doc"].to_numpy()[last], links["end"].to_numpy()[last], *sides)


def group_strings(groups: Groups, docs: int) -> pa.Array:
    """Each document's groups as text: `a1,a2|b1;a3|b2,b3`."""
    sides = [pc.binary_join(pa.ListArray.from_arrays(x.offsets, x.values.cast(pa.string())), ",") for x in (groups.a, groups.b)]
    offsets = np.searchsorted(groups.doc, np.arange(docs + 1)).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), pc.binary_join_element_wise(*sides, "|")), ";")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last in row_blocks(text_buffers(batch["text"])[1], BLOCK_BYTES):
            yield batch.slice(first, last - first)


def aligned_groups(documents: DataFrame, folder: str) -> DataFrame:
    """(doc_id, start, end, a, b): groups of tokens of both sides that cover the same bytes of the text.

    `start` and `end` count bytes of a blank and the text, `a` and `b` are the ids of the tokens in order.
    Texts that are null, empty or not encoded without loss have no rows.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            kept, links = align(block["text"], load_encoders(folder))
            groups = token_groups(links)
            starts = np.where(np.diff(groups.doc, prepend=-1) > 0, 0, np.roll(groups.end, 1))
            ids = block["doc_id"].take(pa.array(kept[groups.doc]))
            yield pa.RecordBatch.from_arrays([ids, pa.array(starts), pa.array(groups.end), groups.a, groups.b], ["doc_id", "start", "end", "a", "b"])

    texts = documents.select(F.col("doc_id").cast("bigint"), "text")
    return texts.mapInArrow(rows, "doc_id bigint, start bigint, end bigint, a array<bigint>, b array<bigint>")


def _lists(values: pa.Array, owners: np.ndarray, rows: int) -> pa.Array:
    """A list for each row, from values in the order of their rows."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owners, np.arange(rows + 1)).astype(np.int32)), values)


BLOCK_TABLE = (
    "block bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
    "places array<int>, links array<int>, pairs array<bigint>, documents array<int>"
)


def _aligned_block(number: int, block: pa.RecordBatch, encoders: Encoders) -> pa.RecordBatch:
    """A row of BLOCK_TABLE for each document of a block.

    `places` and `links` are the document's pairs of tokens and the number of links of each.
    Places refer to the pairs of the block, which the first row has, with the number of documents that hold each.
    """
    kept, links = align(block["text"], encoders)
    docs, doc = len(kept), links["doc"].to_numpy()
    groups = token_groups(links)
    digests = [hashlib.sha256(text.encode()).hexdigest() for text in group_strings(groups, docs).to_pylist()]
    pairs = pa.table({"doc": links["doc"], "pair": pc.add(pc.multiply(links["a"], PAIR), links["b"])})
    own = pairs.group_by(["doc", "pair"], use_threads=False).aggregate([([], "count_all")])
    own = own.take(pc.sort_indices(own["doc"])).combine_chunks()
    counted = own.group_by("pair", use_threads=False).aggregate([([], "count_all")]).combine_chunks()
    places = pc.index_in(own["pair"], value_set=counted["pair"].combine_chunks()).combine_chunks()
    owners = own["doc"].to_numpy()

    def each(counts: np.ndarray) -> pa.Array:
        """The counts of the encoded documents, and 0 for the others."""
        all_rows = np.zeros(len(block), np.int64)
        all_rows[kept] = counts
        return pa.array(all_rows)

    count = lambda flags: np.bincount(doc[flags.to_numpy()], minlength=docs)
    whole = np.zeros(len(block), bool)
    whole[kept] = True
    row_of = kept[owners] if len(owners) else owners
    texts = iter(digests)
    first = lambda values: pa.array([values.to_pylist() if i == 0 else None for i in range(len(block))], pa.list_(values.type))
    columns = [
        pa.array(np.full(len(block), number)),
        block["doc_id"],
        each(count(links["ends_a"])),
        each(count(links["ends_b"])),
        each(count(links["closes"])),
        each(np.bincount(doc, minlength=docs)),
        pa.array([next(texts) if known else "" for known in whole], pa.string()),
        _lists(places.cast(pa.int32()), row_of, len(block)),
        _lists(own["count_all"].combine_chunks().cast(pa.int32()), row_of, len(block)),
        first(counted["pair"].combine_chunks()),
        first(counted["count_all"].combine_chunks().cast(pa.int32())),
    ]
    return pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in BLOCK_TABLE.split(", ")])


def aligned_blocks(documents: DataFrame, folder: str) -> DataFrame:
    """The aligned documents in blocks, as a table written to the shared folder."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        for number, block in enumerate(_blocks(batches)):
            yield _aligned_block(task + number, block, load_encoders(folder))

    path = output_dir(documents.sparkSession, "aligned-tokens")
    documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(rows, BLOCK_TABLE).write.parquet(path)
    return documents.sparkSession.read.parquet(path)


def _block_pairs(blocks: DataFrame) -> DataFrame:
    counted = blocks.filter("pairs is not null").select("block", F.posexplode(F.arrays_zip("pairs", "documents")).alias("place", "counted"))
    return counted.select("block", "place", F.col("counted.pairs").alias("pair"), F.col("counted.documents").alias("documents"))


def _side_a(pair: str = "pair"):
    return F.shiftright(pair, 32)


def pair_documents(blocks: DataFrame) -> DataFrame:
    """(pair, documents, best): in how many documents two tokens overlap, and whether no other pair of its A token is in more."""
    totals = _block_pairs(blocks).groupBy("pair").agg(F.sum("documents").alias("documents")).withColumn("a", _side_a())
    most = totals.groupBy("a").agg(F.max("documents").alias("most"))  # a row for each entry of the vocabulary
    return totals.join(most, "a").select("pair", "documents", (F.col("documents") == F.col("most")).alias("best"))


def vocabulary_links(documents: DataFrame, folder: str) -> DataFrame:
    """(a, b, documents, best): the pairs of tokens that overlap anywhere, to carry token weights from one vocabulary to the other."""
    found = pair_documents(aligned_blocks(documents, folder))
    return found.select(_side_a().alias("a"), F.col("pair").bitwiseAND(PAIR - 1).alias("b"), "documents", "best")


def link_counts(documents: DataFrame, folder: str) -> DataFrame:
    """Each document's tokens, groups and links, and how common its links are in the corpus.

    Columns: doc_id, n_a, n_b (tokens of each side), n_groups, n_links, n_best (links whose pair of tokens is in as
    many documents as any pair of its A token), count_sum (documents of each link's pair, summed over the links) and
    groups_sha256 (a digest of the token ids by group). Texts that are null, empty or not encoded without loss
    have zeros and an empty digest. Every row of `documents` has a row, repeated ones too; an empty table has none.
    """
    blocks = aligned_blocks(documents, folder)
    totals = _block_pairs(blocks).select("block", "place", "pair").join(pair_documents(blocks), "pair").select(F.col("block").alias("owner"), "place", "documents", "best")
    counts = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]

    def weigh(own: pa.Table, pairs: pa.Table) -> pa.Table:
        """One block: its documents' links weighed by the totals of its pairs."""
        pairs = pairs.take(pc.sort_indices(pairs["place"]))
        places = pc.list_flatten(own["places"])
        bounds = _row_bounds(own["places"].combine_chunks())
        links = pc.list_flatten(own["links"]).cast(pa.int64())
        sums = {}
        for name, weight in (("n_best", pairs["best"].cast(pa.int64())), ("count_sum", pairs["documents"])):
            total = pc.cumulative_sum(pc.multiply(links, weight.take(places))).to_numpy()
            sums[name] = pa.array(np.diff(np.concatenate([[0], total])[bounds]))
        return pa.table({name: own[name] for name in counts} | sums | {"groups_sha256": own["groups_sha256"]})

    schema = ", ".join(f"{name} bigint" for name in [*counts, "n_best", "count_sum"]) + ", groups_sha256 string"
    rows = blocks.select("block", *counts, "groups_sha256", "places", "links").groupBy("block")
    return rows.cogroup(totals.groupBy("owner")).applyInArrow(weigh, schema)


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alignment of the two public vocabularies over all documents; TOKENIZER_DIR names their folder."""
    return link_counts(read_corpus(spark, tables_dir, "documents"), os.environ["TOKENIZER_DIR"])
