"""Document quality by naive Bayes support vectors.

A text is the set of its byte n-grams and of the lengths of its runs of one word.  Each
of these indicators is scaled by the log-ratio of its counts in good and bad examples,
and a linear support vector machine is fitted to the scaled sets by dual coordinate
descent.  A logistic curve over its margins turns them into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType

from promolens.llm.language import held_out
from promolens.llm.storage import table
from promolens.llm.words import WHITESPACE, Splitter

#: Byte n-grams of these lengths share the bins; the last few bins stand for word runs.
LENGTHS, BIN_BITS, RUNS = (1, 2, 3, 4), 16, 4
BINS = (1 << BIN_BITS) + RUNS
#: Labelled documents trained on at most.
SAMPLE = 4000
GOOD = 0.3


class Indicators:
    """The distinct indicators of texts, as sorted bin numbers."""

    def __init__(self):
        self.splitter = Splitter(WHITESPACE, fold=False)
        self.seen = np.zeros(BINS, bool)

    def of(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for words in self.splitter.slices(texts):
            same = words.hash[1:] == words.hash[:-1]
            runs = [same]
            for _ in range(RUNS - 1):
                runs.append(runs[-1][:-1] & same[len(same) - len(runs[-1]) + 1:])
            for a, b, data in zip(words.first[:-1].tolist(), words.first[1:].tolist(), self._texts(words)):
                for k, run in enumerate(runs):
                    if run[a:max(a, b - k - 1)].any():
                        self.seen[(1 << BIN_BITS) + k] = True
                gram = np.zeros(len(data), np.uint32)
                for k in range(LENGTHS[-1]):
                    gram = (gram[:len(data) - k] << np.uint32(8)) | data[k:]
                    if k + 1 in LENGTHS:
                        self.seen[((gram + np.uint32(k)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - BIN_BITS)] = True
                found = np.flatnonzero(self.seen)
                self.seen[found] = False
                yield found

    @staticmethod
    def _texts(words) -> Iterator[np.ndarray]:
        """Each text from its first word to its last."""
        for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
            yield words.text[words.start[a]:words.end[b - 1]] if b > a else words.text[:0]


class QualityModel:
    """Weights per bin: ``scaled`` adds up to the margin, ``square`` to the squared norm."""

    def __init__(self, sets: list[np.ndarray], good: np.ndarray, cost: float = 1.0, passes: int = 15):
        y = np.where(good, 1.0, -1.0)
        counts = np.ones((2, BINS))
        for found, label in zip(sets, good.astype(int)):
            counts[label, found] += 1
        self.ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
        self.square = self.ratio ** 2
        w = np.zeros(BINS)
        norm = [max(np.sqrt(self.square[s].sum()), 1e-9) for s in sets]
        rows = [self.ratio[s] / n for s, n in zip(sets, norm)]
        # The bias is the weight of a feature that every text has.
        self.bias, alpha = 0.0, np.zeros(len(sets))
        # Either class weighs as much as the other.
        most = cost * len(y) / (2 * np.maximum(np.where(good, good.sum(), (~good).sum()), 1))
        rng = np.random.default_rng(5)
        for _ in range(passes):
            for i in rng.permutation(len(sets)):
                slope = y[i] * (w[sets[i]] @ rows[i] + self.bias) - 1
                new = min(max(alpha[i] - slope / 2, 0.0), most[i])   # a row and its bias have squared norm 2
                change = (new - alpha[i]) * y[i]
                if change:
                    alpha[i] = new
                    w[sets[i]] += change * rows[i]
                    self.bias += change
        self.scaled = w * self.ratio
        self.curve = (0.0, 0.0)
        if len(sets):
            self.curve = _logistic(np.array([self.margin(s) for s in sets]), good)

    def margin(self, found: np.ndarray) -> float:
        return self.scaled[found].sum() / max(np.sqrt(self.square[found].sum()), 1e-9) + self.bias

    def score(self, found: np.ndarray) -> float:
        slope, start = self.curve
        return float(1 / (1 + np.exp(-np.clip(slope * self.margin(found) + start, -30, 30))))


def _logistic(margin: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and start of the likeliest logistic curve, with targets drawn in from 0 and 1."""
    n = good.sum(), (~good).sum()
    target = np.where(good, (n[0] + 1) / (n[0] + 2), 1 / (n[1] + 2))
    x = np.c_[margin, np.ones(len(margin))]
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curvature = x.T @ (x * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
        step = np.linalg.solve(curvature, x.T @ (target - p) - 1e-3 * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return float(w[0]), float(w[1])


def train_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Train on the texts of ``docs`` that ``labels`` (doc_id, quality) marks 1 or 0.

    At most ``sample`` labelled documents are used, chosen by a hash of their ids; only
    their sets of bins reach the driver.  Rows with a null in doc_id or quality are left out.
    """
    chosen = (labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "quality").limit(sample))

    @arrow_udf("array<int>")
    def bins(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        indicators = Indicators()
        for texts in batches:
            yield pa.array([found.astype(np.int32) for found in indicators.of(texts)], pa.list_(pa.int32()))

    # ``chosen`` has at most ``sample`` rows, so it is always small enough to broadcast.
    rows = (docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "quality", bins("text").alias("bins")).toArrow().sort_by("doc_id"))
    sets = [np.array(found, np.int64) for found in rows["bins"].to_pylist()]
    return QualityModel(sets, np.array(rows["quality"].to_pylist(), float) > 0)


def with_quality(docs: DataFrame, model: QualityModel, name: str) -> DataFrame:
    """``docs`` with a new column ``name``: how likely each whole text is a good one, from 0 to 1.

    Null, empty and blank texts have no indicators and all get the same score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf(DoubleType())
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        indicators, model = Indicators(), shared.value
        for texts in batches:
            yield pa.array([model.score(found) for found in indicators.of(texts)], pa.float64())

    return docs.withColumn(name, score.asNondeterministic()(F.col("text").cast("string")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document; a fifth of the labels is never trained on."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    aside = held_out(5, 0)
    model = train_quality(docs, table(spark, folder, "labels").where(~aside))
    return with_quality(docs, model, "score").select(
        "doc_id", aside.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
