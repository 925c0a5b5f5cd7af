"""Language identification by a bidirectional gated recurrent network over bytes.

Two recurrent passes, one from each side, give every byte of a text a state; a softmax
over both states labels the byte with a language.  A document's probabilities are the
means over its bytes.  Texts are read whole but in windows of 64 bytes, and no state
carries over from one window to the next.  The network is trained in numpy by backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from promolens.llm.storage import free_name, table
from promolens.llm.words import utf8

#: Bytes that one pass reads at a time, and the width of each direction's state.
SPAN, WIDTH = 64, 8
#: Training windows taken of each language at most, and training steps.
SAMPLE, STEPS = 600, 300
#: Windows read side by side; bounds the memory of a task.
SIDE_BY_SIDE = 2048
UNKNOWN = "und"
_LABEL = StructType([StructField("lang", StringType()), StructField("score", DoubleType())])


class Network:
    """The network's weights, by direction and gate (update, reset, new state).

    ``x`` gives a byte's share of each gate and ``u`` that of the state before it;
    ``v`` and ``c`` turn the states of both directions into languages.
    """

    def __init__(self, languages: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        self.languages = languages
        self.weights = {"x": draw(2, 3, 256, WIDTH), "u": draw(2, 3, WIDTH, WIDTH),
                        "v": draw(2, WIDTH, len(languages)), "c": np.zeros(len(languages), np.float32)}

    def _states(self, side: int, spans: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States (byte, window, WIDTH) after each byte, read in the order given."""
        # A logistic gate is (1 + tanh(x / 2)) / 2; the halves are taken out of the loop.
        half = np.float32(0.5)
        x_update, x_reset, x_new = self.weights["x"][side] * np.array([half, half, 1], np.float32)[:, None, None]
        u_update, u_reset, u_new = self.weights["u"][side] * half
        states = np.empty((*spans.shape, WIDTH), np.float32)
        h = np.zeros(states.shape[1:], np.float32)
        for row, after in zip(spans, states):
            update = x_update.take(row, 0, mode="clip")
            update += h @ u_update
            np.tanh(update, out=update)
            reset = x_reset.take(row, 0, mode="clip")
            reset += h @ u_reset
            np.tanh(reset, out=reset)
            share = h @ u_new
            new = reset * share
            new += share
            new += x_new.take(row, 0, mode="clip")
            np.tanh(new, out=new)
            if keep is not None:
                keep.append((row, h, 2 * share, (1 + update) / 2, (1 + reset) / 2, new))
            rest = h - new
            rest *= half
            np.multiply(update, rest, out=after)
            after += rest
            after += new
            h = after
        return states

    def forward(self, spans: np.ndarray, keep: tuple[list, list, list] | None = None) -> np.ndarray:
        """Language probabilities (byte, window, language) for windows of bytes (byte, window)."""
        spans = spans.astype(np.intp)
        a = self._states(0, spans, keep and keep[0])
        b = self._states(1, spans[::-1], keep and keep[1])[::-1]
        if keep:
            keep[2].extend((a, b))
        p = a @ self.weights["v"][0]
        p += b @ self.weights["v"][1]
        p += self.weights["c"]
        np.exp(p, out=p)      # states lie within 1, so p stays small
        p /= p @ np.ones((p.shape[2], 1), np.float32)
        return p

    def gradients(self, spans: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over all bytes, back through time."""
        kept: tuple[list, list, list] = ([], [], [])
        error = self.forward(spans, kept)
        length, n = spans.shape
        error[:, np.arange(n), labels] -= 1
        error /= length * n
        grad = {k: np.zeros_like(w) for k, w in self.weights.items()}
        grad["c"] = error.sum((0, 1))
        for side in (0, 1):
            grad["v"][side] = np.einsum("tni,tnk->ik", kept[2][side], error)
            down = error @ self.weights["v"][side].T
            down = down[::-1] if side else down
            u = self.weights["u"][side]
            carried = np.zeros((n, WIDTH), np.float32)
            for t in reversed(range(length)):
                row, h, share, update, reset, new = kept[side][t]
                d = carried + down[t]
                d_new = d * (1 - update) * (1 - new * new)
                d_update = d * (h - new) * update * (1 - update)
                d_reset = d_new * share * reset * (1 - reset)
                carried = d * update
                for gate, (at_byte, at_state) in enumerate(((d_update, d_update), (d_reset, d_reset),
                                                            (d_new, d_new * reset))):
                    np.add.at(grad["x"][side, gate], row, at_byte)
                    grad["u"][side, gate] += h.T @ at_state
                    carried += at_state @ u[gate].T
        return grad

    def train(self, spans: np.ndarray, labels: np.ndarray, steps: int = STEPS, batch: int = 128) -> None:
        """Fit the weights to windows (window, byte) with Adam."""
        rng = np.random.default_rng(11)
        moment = {k: (np.zeros_like(w), np.zeros_like(w)) for k, w in self.weights.items()}
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(spans), batch)
            rate = 0.02 * min(1.0, 2 * (1 - step / (steps + 1)))
            for k, g in self.gradients(spans[rows].T, labels[rows]).items():
                first, second = moment[k]
                first += 0.1 * (g - first)
                second += 0.01 * (g * g - second)
                self.weights[k] -= (rate * first / (1 - 0.9 ** step)
                                    / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-7)).astype(np.float32)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Mean language probabilities of whole texts; zeros for texts without a byte."""
        data, offsets = utf8(texts)
        sizes = np.diff(offsets)
        count = -(-sizes // SPAN)                                # windows of each text
        text = np.repeat(np.arange(len(sizes)), count)
        turn = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
        # The last window ends with the text, so it may repeat bytes that have been counted.
        start = np.minimum(turn * SPAN, np.maximum(sizes[text] - SPAN, 0))
        total = np.zeros((len(sizes), len(self.languages)))
        padded = np.r_[data, np.full(SPAN, 32, np.uint8)]
        at = np.arange(SPAN)[:, None]
        for k in range(0, len(text), SIDE_BY_SIDE):
            part = slice(k, k + SIDE_BY_SIDE)
            own, begin = text[part], start[part]
            counts = (at + begin >= turn[part] * SPAN) & (at + begin < sizes[own])
            spans = padded[offsets[own] + begin + at]
            spans[at + begin >= sizes[own]] = 32
            p = np.einsum("tnk,tn->nk", self.forward(spans), counts.astype(np.float32))
            np.add.at(total, own, p)
        return total / np.maximum(sizes, 1)[:, None]


def train_network(examples: DataFrame, sample: int = SAMPLE, steps: int = STEPS) -> Network:
    """Train on ``examples`` (doc_id, text, lang); rows without text or lang are left out.

    About ``sample`` rows of each language give one window each, from a fixed
    pseudo-random place in the text.  This bounds what the driver holds.
    """
    rows = examples.select("doc_id", F.col("text").cast("string").alias("text"), "lang").where(
        r"lang is not null and text rlike '\\p{L}'")
    sizes = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return Network([UNKNOWN])
    draw = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 30)) / float(1 << 30)
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, sample / n)])[F.col("lang")]
    room = F.greatest(F.char_length("text") - SPAN, F.lit(1))
    place = (F.pmod(F.xxhash64("doc_id", F.lit(2)), room) + 1).cast("int")
    windows = (rows.where(draw < share)
               .select("doc_id", "lang", F.substring(F.col("text"), place, F.lit(SPAN)).alias("text"))
               .orderBy("doc_id", "text").limit(2 * sample * len(sizes)).collect())
    network = Network(sorted(sizes))
    number = {lang: k for k, lang in enumerate(network.languages)}
    spans = np.array([np.frombuffer(w.text.encode()[:SPAN].ljust(SPAN), np.uint8) for w in windows]).reshape(-1, SPAN)
    if len(windows):
        network.train(spans, np.array([number[w.lang] for w in windows]), steps)
    return network


def with_language(docs: DataFrame, network: Network, name: str) -> DataFrame:
    """``docs`` with a new column ``name``: (lang, score) of each whole text.

    ``score`` is the mean probability of ``lang`` over the text's bytes.  Texts that are
    null or hold no letter get ``und`` with score 0.  Only the text column is used.
    """
    model = docs.sparkSession.sparkContext.broadcast(network)

    @arrow_udf(_LABEL)
    def label(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        network = model.value
        names = np.array(network.languages, object)
        for texts in batches:
            p = network.probabilities(texts)
            best = p.argmax(1)
            score = np.minimum(p[np.arange(len(p)), best], 1.0)
            yield pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score)], ["lang", "score"])

    text = F.col("text").cast("string")
    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    raw = free_name(docs, f"raw_{name}")
    return (docs.withColumn(raw, label.asNondeterministic()(text))
            .withColumn(name, F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), F.col(raw)).otherwise(nothing))
            .drop(raw))


def in_known_language(docs: DataFrame, network: Network, least: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose language is unknown or scores less than ``least``."""
    found = free_name(docs, "language")
    return with_language(docs, network, found).where(
        (F.col(f"{found}.lang") != UNKNOWN) & (F.col(f"{found}.score") >= least)).drop(found)


def held_out(folds: int, fold: int):
    """Whether a document is kept from training, by the CRC-32 of its id's digits."""
    return F.pmod(F.crc32(F.encode(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "UTF-8")), F.lit(folds)) == fold


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is never trained on."""
    docs = table(spark, folder, "documents")
    aside = held_out(4, 2)
    network = train_network(docs.where(~aside))
    return with_language(docs.select("doc_id", "text"), network, "label").select(
        "doc_id", aside.alias("held_out"), F.col("label.lang").alias("lang_pred"), "label.score")
