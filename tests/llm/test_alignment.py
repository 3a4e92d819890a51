"""Token alignment on small rows made up for the tests, against a plain walk over both token lists."""

import hashlib
import json
import os
from collections import Counter

import pytest

from batchcraft.llm import alignment

TOKENIZERS = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names the folder of the vocabularies")

TEXTS = [
    None, "", " ", "\n", "The quick brown fox.", "The quick brown fox.", "  two  blanks ", "Ünïcödé 漢字 😀 tests", "a\x00b\tc\r\n",
    "<|endoftext|> and <s> </s> are text", "under▁score", "x" * 3000, "a" + " \n" * 3000 + "b", "ﬁne ﬂour", "é vs é", "word " * 2000, "The fox, the FOX; the\n\nfoxes 12345",
]


def tokens(text):
    """(id, bytes) lists of both sides, or two empty lists."""
    import sentencepiece
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{TOKENIZERS}/piece_bpe_32k.model")
    from tokenizers.pre_tokenizers import ByteLevel

    order = [*range(33, 127), *range(161, 173), *range(174, 256)]
    characters = [chr(x) for x in order] + [chr(256 + i) for i in range(68)]
    assert set(characters) == set(ByteLevel.alphabet())
    value = dict(zip(characters, order + [x for x in range(256) if x not in order], strict=True))
    left = [(i, bytes(value[c] for c in a.id_to_token(i))) for i in a.encode(" " + (text or ""), add_special_tokens=False).ids]
    piece = lambda p: bytes([int(p[3:5], 16)]) if p.startswith("<0x") and len(p) == 6 else p.replace("▁", " ").encode()
    right = [(i, piece(b.id_to_piece(i))) for i in b.encode(text or "")]
    whole = (" " + (text or "")).encode()
    return (left, right) if text and all(b"".join(x for _, x in side) == whole for side in (left, right)) else ([], [])


def spans(side):
    end = 0
    for i, content in side:
        yield i, end, (end := end + len(content))


def walk(text):
    """Groups and links of one text."""
    left, right = (list(spans(side)) for side in tokens(text))
    links = [(a, b) for a, s, e in left for b, t, f in right if s < f and t < e]
    common = sorted({e for *_, e in left} & {e for *_, e in right})
    groups, start = [], 0
    for end in common:
        groups.append([[i for i, _, e in side if start < e <= end] for side in (left, right)])
        start = end
    return len(left), len(right), groups, links


def test_counts_equal_a_plain_walk(spark, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 4000)
    rows = [(i, t, 7, 7, [1]) for i, t in enumerate(TEXTS)] + [(4, TEXTS[4], 7, 7, [1])]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, block bigint, n_a int, places array<int>").repartition(3)
    walked = [(i, *walk(t)) for i, t, *_ in rows]
    held = Counter(pair for *_, links in walked for pair in set(links))
    most = {}
    for (a, _), n in held.items():
        most[a] = max(most.get(a, 0), n)
    expected = []
    for i, n_a, n_b, groups, links in walked:
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        digest = hashlib.sha256(text.encode()).hexdigest() if groups else ""
        expected.append((i, n_a, n_b, len(groups), len(links), sum(held[x] == most[x[0]] for x in links), sum(held[x] for x in links), digest))
    found = alignment.link_counts(documents, TOKENIZERS)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    pairs = {(r.a, r.b): (r.documents, r.best) for r in alignment.vocabulary_links(documents, TOKENIZERS).collect()}
    assert pairs == {x: (n, n == most[x[0]]) for x, n in held.items()}


def test_groups_cover_each_text(spark):
    rows = alignment.aligned_groups(spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string"), TOKENIZERS).collect()
    for i, text in enumerate(TEXTS):
        own = sorted((r.start, r.end, r.a, r.b) for r in rows if r.doc_id == i)
        assert [[a, b] for *_, a, b in own] == walk(text)[2]
        assert [s for s, *_ in own] == [0, *(e for _, e, *_ in own)][: len(own)]


def test_empty_table(spark):
    assert alignment.link_counts(spark.createDataFrame([], "doc_id bigint, text string"), TOKENIZERS).collect() == []


def test_vocabulary_is_read_whole():
    with open(f"{TOKENIZERS}/byte_bpe_50k.json", encoding="utf-8") as file:
        size = len(json.load(file)["model"]["vocab"])
    loaded = alignment.load_encoders(TOKENIZERS)
    assert len(loaded.a_bytes) == size and loaded.a_bytes.null_count == 0
