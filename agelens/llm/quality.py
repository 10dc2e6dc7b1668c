"""Ordinal quality classifier: cumulative-link regression over hashed text, fitted on graded documents."""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agelens.llm.bpe import Remembered
from agelens.llm.words import extended, slices, texts, words

BUCKETS = 1 << 18
SAMPLE = 12_000  # graded documents that a fit reads at most, those with the smallest hash of their id
MIN_SHARE = 1 / 600  # of the sample, and MIN_DOCUMENTS at least, must hold a feature for it to get a weight
MIN_DOCUMENTS = 5
_SYMBOLS = bytes(b for b in range(33, 127) if not chr(b).isalnum())
_UPPER = bytes(range(65, 91))


def features(text: bytes) -> set[bytes]:
    """The distinct words of a text, and its style: steps of word variety, symbols, capitals and length."""
    row = words(text)
    found = set(row)
    size = len(text) or 1
    symbols = (size - len(text.translate(None, _SYMBOLS))) / size
    upper = (size - len(text.translate(None, _UPPER))) / size
    variety = len(found) / (len(row) or 1)
    length = len(row).bit_length()
    found.update((b" variety %d %d" % (length, variety * 10), b" symbols %d" % min(symbols * 40, 20),
                  b" capitals %d" % min(upper * 20, 10), b" length %d" % length))
    return found


def _bucket(word: bytes) -> int:
    return zlib.crc32(word) % BUCKETS


@dataclass
class OrdinalModel:
    """P(grade >= k) = sigmoid(score - thresholds[k - 1]), with one weight vector for all grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tail(self, scores: np.ndarray) -> np.ndarray:
        """The probability of reaching each grade from 1 up, one column per grade."""
        return 1 / (1 + np.exp(-np.clip(scores[:, None] - self.thresholds, -30, 30)))


def fit_ordinal(rows: list[np.ndarray], grades: np.ndarray, levels: int, steps: int = 300, rate: float = 0.05,
                penalty: float = 0.0003, shrink: float = 0.005) -> OrdinalModel:
    """Maximum likelihood by full-batch Adam steps, with a squared penalty on the weights.

    Each step also moves every weight `shrink` towards 0, so that words which
    tell little end at 0 and long documents do not gather their noise.
    """
    if not rows:
        return OrdinalModel(np.zeros(BUCKETS), np.arange(levels - 1.0))
    sizes = np.array([len(r) for r in rows], np.int64)
    columns = np.concatenate([*rows, np.zeros(0, np.int64)]).astype(np.int64)
    used, columns = np.unique(columns, return_inverse=True)
    common = np.bincount(columns, minlength=len(used)) >= max(MIN_DOCUMENTS, MIN_SHARE * len(rows))
    owner = np.repeat(np.arange(len(rows)), sizes)
    keep = common[columns]
    owner, columns = owner[keep], (np.cumsum(common) - 1)[columns[keep]]
    used = used[common]
    n, w = len(rows), np.zeros(len(used))
    gaps = np.append(-1.0, np.zeros(levels - 2))  # first threshold, then the logarithms of the distances
    p = np.concatenate([w, gaps])
    m, v = np.zeros_like(p), np.zeros_like(p)
    for step in range(1, steps + 1):
        w, gaps = p[: len(used)], p[len(used):]
        cuts = np.cumsum(np.append(gaps[0], np.exp(gaps[1:])))
        score = np.bincount(owner, w[columns], n)
        reach = 1 / (1 + np.exp(-np.clip(score[:, None] - cuts, -30, 30)))
        reach = np.hstack([np.ones((n, 1)), reach, np.zeros((n, 1))])
        slope = reach * (1 - reach)
        rows_at = np.arange(n)
        chance = np.maximum(reach[rows_at, grades] - reach[rows_at, grades + 1], 1e-9)
        low, high = slope[rows_at, grades] / chance, slope[rows_at, grades + 1] / chance
        by_score = -(low - high) / n
        by_cut = np.zeros(levels + 1)
        np.add.at(by_cut, grades, low / n)
        np.add.at(by_cut, grades + 1, -high / n)
        by_cut = by_cut[1:-1]
        by_gap = np.cumsum(by_cut[::-1])[::-1] * np.append(1.0, np.exp(gaps[1:]))
        g = np.concatenate([np.bincount(columns, by_score[owner], len(used)) + penalty * w, by_gap])
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        p = p - rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        p[: len(used)] = np.sign(p[: len(used)]) * np.maximum(np.abs(p[: len(used)]) - shrink, 0)
    weights = np.zeros(BUCKETS)
    weights[used] = p[: len(used)]
    gaps = p[len(used):]
    return OrdinalModel(weights, np.cumsum(np.append(gaps[0], np.exp(gaps[1:]))))


def train(docs: DataFrame, grades: DataFrame, levels: int = 3, sample: int = SAMPLE) -> OrdinalModel:
    """Fits the model on documents with a `grade` from 0 to levels - 1 in `grades` (`doc_id`, `grade`).

    Reads at most `sample` graded documents. Null grades and grades outside the
    range are left out; null texts are empty. Without any graded document the
    model gives every text the same probabilities.
    """
    chosen = (grades.select("doc_id", F.col("grade").cast("int").alias("grade")).filter(F.col("grade").between(0, levels - 1))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(sample))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "grade", "text")

    def hashed(batches):
        for batch in slices(batches):
            found = [np.unique([_bucket(f) for f in features(t)]).astype(np.int32) for t in texts(batch)]
            yield pa.RecordBatch.from_arrays([*map(batch.column, ("doc_id", "grade")), pa.array([f.tobytes() for f in found], pa.binary())],
                                             names=["doc_id", "grade", "buckets"])

    found = rows.mapInArrow(hashed, extended(rows.select("doc_id", "grade"), "buckets binary")).toPandas()
    found = found.sort_values(["doc_id", "grade"])
    return fit_ordinal([np.frombuffer(b, np.int32) for b in found.buckets], found.grade.to_numpy(np.int64), levels)


def score(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """Adds `expected_grade` and `tail` (the probability of reaching each grade from 1 up) to every row.

    A null or empty text is scored by its style alone. Earlier columns of these
    names are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("expected_grade", "tail")

    def rate(batches):
        weight = Remembered(lambda word: float(sent.value.weights[_bucket(word)])).__getitem__
        for batch in slices(batches):
            tail = sent.value.tail(np.array([sum(map(weight, features(t))) for t in texts(batch)]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tail.sum(axis=1)), pa.array(list(tail), pa.list_(pa.float64()))],
                                             names=[*batch.schema.names, "expected_grade", "tail"])

    return kept.mapInArrow(rate, extended(kept, "expected_grade double, tail array<double>"))


def grades_from_labels(labels: DataFrame) -> DataFrame:
    """Grade 2 without a fault, 1 if of poor quality or toxic, 0 if both. Null where a label is null."""
    return labels.select("doc_id", (2 - (F.col("quality") == 0).cast("int") - (F.col("toxic") == 1).cast("int")).alias("grade"))


def good_enough(least: float = 0.7):
    """The selection rule: the top grade is at least this likely."""
    return F.element_at("tail", -1) >= least
