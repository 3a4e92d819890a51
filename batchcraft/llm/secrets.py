"""Secret scans: patterns, and a convolutional network over every other candidate.

Three patterns find assignments, access keys and long hexadecimal strings. Every other
string that looks like a credential (16 characters or more with letters and digits, or
the value of an assignment) is a candidate. A small character convolution, written in
numpy, scores the candidate with its surrounding text. It is trained on the labelled
findings of all documents: what the patterns find counts as secret, and e-mail addresses,
links, numbers and long words as harmless. A calibrated threshold holds a stated recall on
findings that were kept out of training; with it, candidates are added that the patterns miss.

Training is distributed: in each round, every task improves the same network on its part of
the findings, and the mean of the results starts the next round.
"""

from __future__ import annotations

import hashlib
import pickle
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchcraft.llm.corpus import checkpointed, read_corpus

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[+/_.=A-Za-z-]*[0-9])[A-Za-z0-9+/_.=-]{16,}")
# What else the network learns from: strings with digits, addresses, links and long words.
_OTHER = re.compile(r"(?<!\S)[^\s0-9@/]*+[0-9@/]\S*|\b\w{14,}")
_KINDS = ("assign", "access", "hex", "model")

CONTEXT = 24
WIDTH = 72
MIN_RECALL = 0.99
ROUNDS = 5
PART_FINDINGS = 50_000  # that one task trains on
LOGIT_STEPS = 256  # per unit, to which scores are rounded down where they are counted
TEXTS_AT_ONCE = 200
FINDINGS_AT_ONCE = 500  # that are scored; each takes about 10 KB meanwhile

Span = tuple[int, int, int]


def pattern_spans(text: str) -> list[Span]:
    """(start, kind, end) of what the patterns find; kind is an index into the kinds."""
    spans = []
    if ":" in text or "=" in text:
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(spans)


def candidate_spans(text: str) -> list[tuple[int, int]]:
    """Strings of 16 characters or more that hold a digit and a letter."""
    found = ((m.start(), m.end()) for m in _CANDIDATE.finditer(text))
    return [(a, b) for a, b in found if any(c.isalpha() for c in text[a:b])]


def _apart(found: Iterable[tuple[int, int]], secrets: list[Span]) -> list[tuple[int, int]]:
    """Those of the found strings that overlap none of the secrets, which are sorted."""
    starts, reach = [start for start, _, _ in secrets], list(accumulate((end for _, _, end in secrets), max))
    return [(a, b) for a, b in found if not (before := bisect_left(starts, b)) or reach[before - 1] <= a]


# Characters by class: the network sees these, not the letters themselves, but for
# digits, punctuation and the letters of hexadecimal numbers.
_CLASSES = np.zeros(256, np.int8)
for _i, _group in enumerate(("abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\n", ":", "=", "\"'", "@", ".", "/", "-_+", ",;()")):
    _CLASSES[[ord(c) for c in _group]] = _i + 1
N_CLASSES = int(_CLASSES.max()) + 2


def encode(text: str, start: int, end: int) -> np.ndarray:
    """Character classes of a candidate with the text before it; marked where it begins."""
    window = text[max(0, start - CONTEXT) : start].rjust(CONTEXT) + text[start : end + 4]
    codes = np.frombuffer(window[:WIDTH].ljust(WIDTH).encode("latin-1", "replace"), np.uint8)
    return _CLASSES[codes]


@dataclass
class CharacterNetwork:
    """Convolution over character classes, the largest response of each filter, a logistic unit."""

    filters: np.ndarray  # (width, classes, filters)
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: float
    scale: float = 1.0
    shift: float = 0.0
    threshold: float = 1.0

    def _responses(self, codes: np.ndarray) -> np.ndarray:
        width = len(self.filters)
        steps = codes.shape[1] - width + 1
        return sum(self.filters[k][codes[:, k : k + steps]] for k in range(width)) + self.filter_bias

    def logits(self, codes: np.ndarray) -> np.ndarray:
        parts = (codes[i : i + FINDINGS_AT_ONCE] for i in range(0, max(len(codes), 1), FINDINGS_AT_ONCE))
        top = np.concatenate([self._responses(part).max(1) for part in parts])
        return np.maximum(top, 0) @ self.weights + self.bias

    def calibrated(self, logits: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * logits + self.shift, -30, 30)))

    def probabilities(self, codes: np.ndarray) -> np.ndarray:
        return self.calibrated(self.logits(codes))


def _new_network(rng: np.random.Generator, filters: int = 16, width: int = 6) -> CharacterNetwork:
    return CharacterNetwork(rng.normal(0, 0.3, (width, N_CLASSES, filters)), np.zeros(filters), rng.normal(0, 0.3, filters), 0.0)


def _descend(net: CharacterNetwork, x: np.ndarray, labels: np.ndarray, share: float, epochs: int, rng: np.random.Generator) -> None:
    """Gradient descent with momentum. Both labels weigh the same in all; `share` of the findings are secrets."""
    y, share = labels.astype(float), min(max(share, 1e-6), 1 - 1e-6)
    balance = np.where(y == 1, 0.5 / share, 0.5 / (1 - share))
    parameters = [net.filters, net.filter_bias, net.weights]
    moments = [np.zeros_like(p) for p in parameters]
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(y)), max(1, len(y) // 64)):
            responses = net._responses(x[batch])
            best, top = responses.argmax(1), responses.max(1)
            active = np.maximum(top, 0)
            error = (1 / (1 + np.exp(-np.clip(active @ net.weights + net.bias, -30, 30))) - y[batch]) * balance[batch] / len(batch)
            back = error[:, None] * net.weights * (top > 0)
            kernel = np.zeros_like(net.filters)
            columns = np.broadcast_to(np.arange(len(net.weights)), best.shape)
            for k in range(len(kernel)):
                np.add.at(kernel[k], (np.take_along_axis(x[batch], best + k, 1), columns), back)
            for p, m, g in zip(parameters, moments, (kernel, back.sum(0), active.T @ error), strict=True):
                m *= 0.9
                m += g
                p -= 0.3 * m
            net.bias -= 0.3 * error.sum()


def train_network(codes: np.ndarray, labels: np.ndarray, filters: int = 16, width: int = 6, epochs: int = 30, seed: int = 0) -> CharacterNetwork:
    """Fit to findings at hand; then calibrate, and set the threshold, on a fifth held out."""
    rng = np.random.default_rng(seed)
    held = rng.random(len(labels)) < 0.2
    net = _new_network(rng, filters, width)
    _descend(net, codes[~held], labels[~held], labels[~held].mean(), epochs, rng)
    check = held if held.any() and 0 < labels[held].sum() < held.sum() else ~held
    _calibrate(net, codes[check], labels[check])
    return net


def _calibrate(net: CharacterNetwork, codes: np.ndarray, labels: np.ndarray) -> None:
    steps, counts = np.unique(np.stack([np.floor(net.logits(codes) * LOGIT_STEPS), labels]), axis=1, return_counts=True)
    _calibrate_counts(net, steps[0], steps[1], counts)


def _calibrate_counts(net: CharacterNetwork, steps: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> None:
    """Fit the logistic scale and shift of the scores, then the threshold.

    It is the highest step of the scores that finds MIN_RECALL of the held-out secrets.
    """
    z, share, secrets = steps / LOGIT_STEPS, counts / counts.sum(), counts[labels == 1].sum()
    y = (labels * (secrets + 1) + (1 - labels)) / (secrets + 2)
    for _ in range(200):
        error = (1 / (1 + np.exp(-np.clip(net.scale * z + net.shift, -30, 30))) - y) * share
        net.scale = max(0.05, net.scale - 0.05 * float(error @ z))
        net.shift -= 0.05 * float(error.sum())
    found = np.flatnonzero(labels == 1)
    found = found[np.argsort(z[found])]
    missed = np.searchsorted(np.cumsum(counts[found]), int((1 - MIN_RECALL) * secrets), side="right")
    net.threshold = float(net.calibrated(z[found[missed]])) if len(found) else 1.0


def labelled_findings(texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """Encoded findings and labels: 1 for what a pattern covers, 0 for other strings."""
    codes, labels = [np.zeros(WIDTH, np.int8)], [0]
    for text in texts:
        secrets = pattern_spans(text)
        others = _apart(candidate_spans(text) + [m.span() for m in _OTHER.finditer(text)], secrets)
        codes += [encode(text, start, end) for start, _, end in secrets] + [encode(text, start, end) for start, end in others]
        labels += [1] * len(secrets) + [0] * len(others)
    return np.array(codes), np.array(labels)


def _arrays(batches: Iterable[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """Codes and labels of the rows of `training_findings`."""
    rows = [(code, secret) for b in batches for code, secret in zip(b["codes"].to_pylist(), b["secret"].to_pylist(), strict=True)]
    return np.frombuffer(b"".join(code for code, _ in rows), np.int8).reshape(-1, WIDTH), np.array([s for _, s in rows], np.int64)


def training_findings(documents: DataFrame) -> DataFrame:
    """(codes, secret, held): the encoded findings of all whole texts; a fifth is held out of training.

    Equal findings count once, so a notice in thousands of copies doesn't outweigh the rest.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), TEXTS_AT_ONCE):
                codes, labels = labelled_findings(text.as_py() or "" for text in batch["text"].slice(first, TEXTS_AT_ONCE))
                columns = [pa.array([c.tobytes() for c in codes[1:]], pa.binary()), pa.array(labels[1:] == 1)]
                yield pa.RecordBatch.from_arrays(columns, ["codes", "secret"])

    found = documents.select("text").mapInArrow(encoded, "codes binary, secret boolean").distinct()
    return found.withColumn("held", F.pmod(F.xxhash64("codes"), F.lit(5)) == 0)


def fit_network(documents: DataFrame) -> CharacterNetwork | None:
    """Train on the findings of all documents; None if no text has a secret.

    The result depends neither on the order of the documents nor on their partitions.
    """
    findings = checkpointed(training_findings(documents))
    sizes = {(r.held, r.secret): r["count"] for r in findings.groupBy("held", "secret").count().collect()}
    if not any(secret for _, secret in sizes):
        return None
    # With too few findings to hold some out, all serve for both.
    training, check = (findings.filter("not held"), findings.filter("held")) if len(sizes) == 4 else (findings, findings)
    counted = {secret: sum(n for (held, s), n in sizes.items() if s == secret and (len(sizes) < 4 or not held)) for secret in (True, False)}
    total = sum(counted.values())
    share = counted[True] / total
    # Few findings are gone through more often.
    epochs = 1 + 5 * PART_FINDINGS // max(total, PART_FINDINGS)
    parts = checkpointed(training.repartition(1 + total // PART_FINDINGS, "codes").sortWithinPartitions("codes", "secret"))
    net = _new_network(np.random.default_rng(0))
    for number in range(ROUNDS):

        def improved(batches: Iterator[pa.RecordBatch], net: CharacterNetwork = net, number: int = number) -> Iterator[pa.RecordBatch]:
            codes, labels = _arrays(batches)
            if len(labels):
                _descend(net, codes, labels, share, epochs, np.random.default_rng(number))
                yield pa.RecordBatch.from_arrays([pa.array([len(labels)]), pa.array([pickle.dumps(net)])], ["n", "network"])

        rows = parts.mapInArrow(improved, "n bigint, network binary").collect()
        networks, weights = [pickle.loads(row.network) for row in rows], [row.n for row in rows]
        mean = lambda name: np.average([getattr(n, name) for n in networks], axis=0, weights=weights)
        net = CharacterNetwork(mean("filters"), mean("filter_bias"), mean("weights"), float(mean("bias")))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, labels = _arrays([batch])
            steps = np.floor(net.logits(codes) * LOGIT_STEPS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(steps), pa.array(labels)], ["step", "label"])

    counts = check.mapInArrow(scored, "step bigint, label bigint").groupBy("step", "label").count().orderBy("step", "label").collect()
    _calibrate_counts(net, *np.array([tuple(row) for row in counts]).T)
    return net


def find_spans(text: str, network: CharacterNetwork | None) -> list[Span]:
    """All spans of a text, by start and kind: those of the patterns, and what the network adds."""
    spans = pattern_spans(text)
    if network is not None:
        others = _apart(candidate_spans(text), spans)
        if others:
            scores = network.probabilities(np.array([encode(text, a, b) for a, b in others]))
            spans += [(a, 3, b) for (a, b), p in zip(others, scores, strict=True) if p >= network.threshold]
    return sorted(spans)


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{_KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan_secrets(documents: DataFrame, network: CharacterNetwork | None) -> DataFrame:
    """doc_id, number of findings by pattern, a digest of those, and all spans as kind:start:end.

    Positions count code points. One row per input row; a null text is empty and has no
    spans; ids may be null or repeat.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                spans = find_spans(text.as_py() or "", network)
                kinds = [kind for _, kind, _ in spans]
                digest = hashlib.sha256(_joined([s for s in spans if s[1] < 3]).encode()).hexdigest()
                rows.append((kinds.count(0), kinds.count(1), kinds.count(2), digest, _joined(spans)))
            values = list(zip(*rows, strict=True)) or [[]] * 5
            types = [pa.int64()] * 3 + [pa.string()] * 2
            columns = [pa.array(v, t) for v, t in zip(values, types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), *columns], schema_names)

    schema_names = ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]
    schema = "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"
    return documents.select("doc_id", "text").mapInArrow(scan, schema)


def redacted(documents: DataFrame, network: CharacterNetwork | None, mask: str = "[secret]") -> DataFrame:
    """The documents with every finding in `text` replaced by `mask`; other columns as they are."""

    def clean(text: str | None) -> str | None:
        if text is None:
            return None
        parts, at = [], 0
        for start, _, end in find_spans(text, network):
            if end > at:
                parts += [text[at:start], mask] if start >= at else []
                at = end
        return "".join(parts) + text[at:]

    def cleaned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for first in range(0, len(texts), TEXTS_AT_ONCE):
                yield pa.array([clean(text.as_py()) for text in texts.slice(first, TEXTS_AT_ONCE)], pa.string())

    return documents.withColumn("text", F.arrow_udf(cleaned, "string")("text"))


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the secrets in every document."""
    documents = read_corpus(spark, tables_dir, "documents")
    return scan_secrets(documents, fit_network(documents))
