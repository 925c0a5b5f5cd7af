"""Find and remove benchmark text in training documents.

Benchmark items are cut into windows of consecutive words, whose hashes are broadcast.
Every window of a document's words is looked up; each hit is confirmed on the words
themselves.  The benchmark is read in slices of bounded size, one broadcast each, so
its size is not limited by memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

from promolens.llm.storage import free_name, saved, table
from promolens.llm.words import PUNCTUATION, Splitter, Words, windows

WINDOW = 10
#: Most bytes of benchmark text in one broadcast; its index takes about six times as much.
SLICE = 8 << 20

FOUND = ("struct<n_words:bigint, spans:array<struct<first:int, last:int, start:bigint, stop:bigint>>, "
         "items:array<string>>")
FOUND_ARROW = pa.struct([
    ("n_words", pa.int64()),
    ("spans", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()),
                                  ("start", pa.int64()), ("stop", pa.int64())]))),
    ("items", pa.list_(pa.string()))])
_LOWER = bytes.maketrans(bytes(range(0x41, 0x5B)), bytes(range(0x61, 0x7B)))


class Plain:
    """One text's words, lower-cased and joined by spaces, with each word's place in them."""

    def __init__(self, words: Words, a: int, b: int):
        start, end = words.start[a:b].tolist(), words.end[a:b].tolist()
        text = words.text
        base = start[0] if start else 0
        raw = text[base:end[-1]].tobytes().translate(_LOWER) if start else b""
        self.text = b" ".join([raw[s - base:e - base] for s, e in zip(start, end)])
        self.start = np.r_[0, np.cumsum(words.end[a:b] - words.start[a:b] + 1)]

    def window(self, at: int, n: int) -> bytes:
        return self.text[self.start[at]:self.start[at + n] - 1]


class WindowIndex:
    """Windows of benchmark items by hash, for each window length in use."""

    def __init__(self, items: list[tuple[str | None, str | None]], size: int = WINDOW):
        self.names = [name for name, _ in items]
        self.plain: list[Plain] = []
        found: dict[int, list] = {}
        for words in Splitter(PUNCTUATION).slices(pa.array([text for _, text in items], pa.string())):
            for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
                self.plain.append(Plain(words, a, b))
                if b > a:
                    n = min(size, b - a)
                    h = windows(words.hash[a:b], n)
                    found.setdefault(n, []).append((h, np.full(len(h), len(self.plain) - 1), np.arange(len(h))))
        self.lengths = {}
        for n, parts in found.items():
            h, item, at = (np.concatenate(c) for c in zip(*parts))
            order = np.argsort(h, kind="stable")
            seen = np.zeros(1 << 20, bool)   # a first look that few other windows pass
            seen[h >> np.uint64(44)] = True
            self.lengths[n] = (h[order], item[order], at[order], seen)

    def hits(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """(text, first word, length, item) of every confirmed window, by text."""
        hits = []
        for n, (known, item, at, seen) in self.lengths.items():
            h = windows(words.hash, n)
            places = np.flatnonzero(seen[h >> np.uint64(44)])
            low = np.searchsorted(known, h[places], "left")
            high = np.searchsorted(known, h[places], "right")
            text = np.searchsorted(words.first, places, "right") - 1
            ok = (high > low) & (places + n <= words.first[text + 1])
            hits += [(t, p, n, low_, high_) for t, p, low_, high_ in
                     zip(text[ok].tolist(), places[ok].tolist(), low[ok].tolist(), high[ok].tolist())]
        current, plain = -1, None
        for t, p, n, low, high in sorted(hits):
            if t != current:
                current, first = t, int(words.first[t])
                plain = Plain(words, first, int(words.first[t + 1]))
            window = plain.window(p - first, n)
            _, item, at, _ = self.lengths[n]
            for k in range(low, high):
                if self.plain[item[k]].window(int(at[k]), n) == window:
                    yield t, p - first, n, int(item[k])


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], b))
        else:
            out.append((a, b))
    return out


def _finder(index) -> Callable:
    """A function that adds one slice's hits to what earlier slices found."""
    @arrow_udf(FOUND)
    def find(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        splitter, known = Splitter(PUNCTUATION), index.value
        for texts, before in batches:
            before = before.to_pylist()
            out = []
            for words in splitter.slices(texts):
                spans: dict[int, list] = {}
                items: dict[int, set] = {}
                for t, at, n, item in known.hits(words):
                    spans.setdefault(t, []).append((at, at + n))
                    items.setdefault(t, set()).add(item)
                counts = np.diff(words.first).tolist()
                begin = len(out)
                for t, count in enumerate(counts):
                    old = before[begin + t]
                    names = {known.names[i] for i in items.get(t, ())} - {None}
                    ranges = spans.get(t, [])
                    if old:
                        names |= set(old["items"])
                        ranges = ranges + [(s["first"], s["last"]) for s in old["spans"]]
                    first = int(words.first[t])
                    origin = int(words.start[first]) if count else 0
                    out.append({"n_words": count, "items": sorted(names), "spans": [
                        {"first": a, "last": b, "start": int(words.start[first + a]) - origin,
                         "stop": int(words.end[first + b - 1]) - origin} for a, b in _merged(ranges)]})
            yield pa.array(out, FOUND_ARROW)
    return find.asNondeterministic()   # so that Spark never evaluates it twice for one row


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, name: str, window: int = WINDOW,
                        slice_bytes: int = SLICE) -> DataFrame:
    """``docs`` with a new column ``name`` that says which benchmark text each row holds.

    Words are runs of ASCII letters and digits and all non-ASCII characters, with A-Z
    lower-cased.  An item's windows are its runs of ``window`` consecutive words; a
    shorter item is one window of all its words.  The column holds the number of words,
    the merged spans of words inside occurring windows (first, last exclusive, and their
    bytes counted from the first word) and the sorted ids of the items whose windows
    occur.

    Null and empty texts have no words, items without words never occur, and rows that
    repeat an item count once.  An item without an id marks words but is not listed.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = total // slice_bytes + 1
    docs = docs.withColumn(name, F.lit(None).cast(FOUND))
    for k in range(slices):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == k).distinct()
        index = spark.sparkContext.broadcast(WindowIndex([tuple(r) for r in part.collect()], window))
        docs = docs.withColumn(name, _finder(index)(F.col("text").cast("string"), F.col(name)))
        if k + 1 < slices:
            docs = saved(docs, "decontamination")   # one slice in memory at a time
    return docs


def without_benchmark_documents(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the rows that hold any window of a benchmark item."""
    found = free_name(docs, "found")
    return find_benchmark_text(docs, benchmark, found, window).where(F.size(f"{found}.spans") == 0).drop(found)


@arrow_udf(StringType())
def _cut(texts: pa.Array, found: pa.Array) -> pa.Array:
    out = []
    for text, row in zip(texts.to_pylist(), found.to_pylist()):
        if row["spans"]:
            data = text.encode()
            origin = int(next(Splitter(PUNCTUATION).slices(pa.array([text]))).start[0])
            for span in reversed(row["spans"]):
                data = data[:origin + span["start"]] + data[origin + span["stop"]:]
            text = data.decode()
        out.append(text)
    return pa.array(out, pa.string())


def without_benchmark_spans(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with the words inside benchmark windows cut out of their texts; no row is dropped."""
    found = free_name(docs, "found")
    return (find_benchmark_text(docs, benchmark, found, window)
            .withColumn("text", _cut(F.col("text").cast("string"), F.col(found))).drop(found))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and a digest of the items it holds."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = find_benchmark_text(docs, table(spark, folder, "benchmark"), "found")
    hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
    return found.select("doc_id", "found.n_words", hit.alias("n_hit"),
                        F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "found.items"), 256).alias("items_sha256"),
                        (hit > 0).alias("contaminated"))
