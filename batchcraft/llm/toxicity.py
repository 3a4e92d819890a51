"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on ordinary text and one on the words that
set toxic text apart. A text is cut into short windows, and each is compressed twice: with
the ordinary dictionary, and with the toxic one added to it. The bytes that the addition
saves say how much a window resembles toxic text. A single short match in a window saves
next to nothing, so the words that set toxic text apart are also counted. How many windows
save how much, and the count, are turned into a probability by a logistic function,
calibrated on labelled texts that the dictionaries have not seen.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard as zstd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchcraft.llm.corpus import read_corpus

THRESHOLD = 0.7
TOXIC_TEXTS, ORDINARY_TEXTS = 2000, 5000
TEXT_CHARS = 20_000  # of a training text; scores use whole texts

WINDOW_BYTES = 96
LEVEL = 13
ORDINARY_BYTES, TOXIC_BYTES = 32 * 1024, 4 * 1024
SAVINGS = (2, 3, 4, 5, 6, 8)

FRAGMENTS = range(4, 8)  # lengths, with the blank before a word
MIN_SHARE, MIN_RATIO, MAX_FRAGMENTS, PER_TEXT = 0.01, 5, 64, 3
DEVIATIONS = 1.5  # standard deviations of a fragment's count


def text_windows(text: str) -> list[bytes]:
    """The text in lower case, cut at blanks into windows of about WINDOW_BYTES."""
    data, windows, at = text.lower().encode("utf-8", "replace"), [], 0
    while at < len(data):
        end = data.find(b" ", at + WINDOW_BYTES, at + 2 * WINDOW_BYTES)
        end = end if end >= 0 else at + 2 * WINDOW_BYTES
        windows.append(data[at:end])
        at = end
    return windows


def _repeated_fragments(text: str) -> set[str]:
    """The fragments that two words of a text or more have; a blank stands for a word's start."""
    once, again = set(), set()
    for word in text.split():
        own = {f" {word}"[i : i + n] for n in FRAGMENTS for i in range(len(word) + 2 - n)}
        again |= own & once
        once |= own
    return again


def distinctive_fragments(toxic: Sequence[str], ordinary: Sequence[str]) -> list[str]:
    """Few word fragments that recur within toxic texts, seldom within ordinary ones, and cover the toxic texts.

    Many ordinary texts may have such a word once, so only texts with two or more count. A
    fragment weighs the number of its toxic texts times the logarithm of how much more
    frequent it is in them. The heaviest comes first; a text that has PER_TEXT of those
    chosen no longer counts.
    """
    own = [_repeated_fragments(text) for text in toxic]
    seen = Counter(f for fragments in own for f in fragments)
    least = max(2, MIN_SHARE * len(toxic))
    frequent = {f for f, n in seen.items() if n >= least}
    usual = Counter()
    for text in ordinary:
        usual.update(_repeated_fragments(text) & frequent)
    # The toxic texts count less their deviation, so that a few chance repeats are no signal.
    surely = {f: seen[f] - DEVIATIONS * seen[f] ** 0.5 for f in frequent}
    ratios = {f: surely[f] / len(toxic) * (len(ordinary) + 1) / (usual[f] + 0.5) for f in frequent}
    weights = {f: float(np.log(r)) for f, r in ratios.items() if r > MIN_RATIO}
    having: dict[str, set[int]] = {f: set() for f in weights}
    for i, fragments in enumerate(own):
        for fragment in fragments & weights.keys():
            having[fragment].add(i)
    needed = [PER_TEXT] * len(toxic)
    chosen: list[str] = []
    while having and len(chosen) < MAX_FRAGMENTS:
        best = max(having, key=lambda f: (len(having[f]) * weights[f], len(f), f))
        texts = having.pop(best)
        if len(texts) < least:
            break
        chosen.append(best)
        done = set()
        for i in texts:
            needed[i] -= 1
            if not needed[i]:
                done.add(i)
        having = {f: t - done for f, t in having.items() if f not in best and best not in f}
    return chosen


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """A trained dictionary, or the samples themselves if they are too few to train on."""
    try:
        return zstd.train_dictionary(size, samples).as_bytes()
    except zstd.ZstdError:
        return b"".join(samples)[-size:]


class CompressionClassifier:
    """Dictionaries and calibration; picklable, since compressors are made where they are used."""

    def __init__(self, toxic: Sequence[str], ordinary: Sequence[str]):
        self.fragments = distinctive_fragments(toxic, ordinary)
        passages = [" ".join(w for w in dict.fromkeys(t.split()) if any(f in f" {w}" for f in self.fragments)) for t in toxic]
        self.ordinary = _dictionary([w for t in ordinary for w in text_windows(t)][:60_000], ORDINARY_BYTES)
        self.toxic = _dictionary([f" {p} ".encode() for p in passages if p], TOXIC_BYTES)
        self.weights = np.zeros(len(SAVINGS) + 4)

    def telling_words(self, text: str) -> int:
        """How many fragments that set toxic text apart are in a text, without overlaps."""
        spaced = " " + " ".join(text.lower().split())
        own = [f for f in self.fragments if f in spaced]
        return len(re.findall("|".join(map(re.escape, own)), spaced)) if own else 0

    def measures(self, texts: Iterator[str]) -> np.ndarray:
        """For each text, logarithms of how many windows save at least so many bytes, of all windows and of telling words.

        The last measure is whether there are two telling words or more.
        """

        def compressor(content: bytes) -> zstd.ZstdCompressor:
            options = {"format": zstd.FORMAT_ZSTD1_MAGICLESS, "write_content_size": 0, "write_checksum": 0, "write_dict_id": 0}
            parameters = zstd.ZstdCompressionParameters.from_level(LEVEL, min_match=4, **options)
            dictionary = zstd.ZstdCompressionDict(content, dict_type=zstd.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(compression_params=parameters)
            return zstd.ZstdCompressor(dict_data=dictionary, compression_params=parameters)

        plain, added = compressor(self.ordinary), compressor(self.toxic + self.ordinary)
        rows = []
        for text in texts:
            saved = np.array([len(plain.compress(w)) - len(added.compress(w)) for w in text_windows(text)] or [0])
            telling = self.telling_words(text)
            rows.append([1.0, *(np.log1p((saved >= s).sum()) for s in SAVINGS), np.log1p(len(saved)), np.log1p(telling), telling > 1])
        return np.array(rows, float).reshape(-1, len(self.weights))

    def calibrate(self, toxic: Sequence[str], ordinary: Sequence[str], ridge: float = 1e-3) -> None:
        """Fit the logistic function by Newton's method, then move it so that THRESHOLD separates best.

        That is where precision and recall on these texts have their highest harmonic mean.
        """
        x = np.concatenate([self.measures(toxic), self.measures(ordinary)])
        y = np.repeat([1.0, 0.0], [len(toxic), len(ordinary)])
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))
            curvature = (x * (p * (1 - p))[:, None]).T @ x / len(y) + ridge * np.eye(x.shape[1])
            self.weights += np.linalg.solve(curvature, x.T @ (y - p) / len(y) - ridge * self.weights)
        order = np.argsort(-(x @ self.weights), kind="stable")
        values, found = (x @ self.weights)[order], np.cumsum(y[order])
        harmonic = 2 * found / (np.arange(1, len(y) + 1) + y.sum())
        harmonic[:-1][values[:-1] == values[1:]] = 0  # equal scores are not separated
        best = int(harmonic.argmax())
        cut = (values[best] + values[min(best + 1, len(y) - 1)]) / 2
        self.weights[0] += np.log(THRESHOLD / (1 - THRESHOLD)) - cut

    def scores(self, texts: Iterator[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.measures(texts) @ self.weights, -30, 30)))


def held_out() -> Column:
    """A third of the documents, by a checksum of the id; their labels are never learned from."""
    return F.coalesce(F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 3 == 1, F.lit(False))


def fit_classifier(documents: DataFrame, labels: DataFrame) -> CompressionClassifier | None:
    """Train on at most TOXIC_TEXTS and ORDINARY_TEXTS labelled documents; None without toxic ones.

    Two thirds of them go into the dictionaries, the others into the calibration.
    """
    known = labels.filter("doc_id is not null and toxic is not null").filter(~held_out())
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    pick = lambda toxic, n: known.filter(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    chosen = pick(1, TOXIC_TEXTS).unionByName(pick(0, ORDINARY_TEXTS))
    texts = documents.select("doc_id", F.lower(F.substring("text", 1, TEXT_CHARS)).alias("text")).filter("text is not null")
    rows = texts.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).collect()
    groups: dict[int, list[str]] = {0: [], 1: []}
    for row in sorted(rows, key=lambda r: r.doc_id):
        groups[row.toxic].append(row.text)
    if len(groups[1]) < 3 or len(groups[0]) < 3:
        return None
    learned = {k: [t for i, t in enumerate(v) if i % 3] for k, v in groups.items()}
    classifier = CompressionClassifier(learned[1], learned[0])
    classifier.calibrate(groups[1][::3], groups[0][::3])
    return classifier


def score_toxicity(documents: DataFrame, classifier: CompressionClassifier | None) -> DataFrame:
    """The documents' doc_id and text with a score from 0 to 1.

    Null and empty texts are scored like a text without toxic windows. Without a
    classifier every score is 0. Ids may be null or repeat.
    """
    if classifier is None:
        return documents.select("doc_id", "text", F.lit(0.0).alias("score"))

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(classifier.scores(text.as_py() or "" for text in texts))

    return documents.select("doc_id", "text", F.arrow_udf(score, "double")("text").alias("score"))


def without_toxic(documents: DataFrame, classifier: CompressionClassifier | None, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below the threshold, with all their columns."""
    if classifier is None:
        return documents

    def keep(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(classifier.scores(text.as_py() or "" for text in texts) < threshold)

    return documents.filter(F.arrow_udf(keep, "boolean")("text"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; `predicted` is 1 from the threshold on."""
    documents = read_corpus(spark, tables_dir, "documents")
    scored = score_toxicity(documents, fit_classifier(documents, read_corpus(spark, tables_dir, "labels")))
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted"))
