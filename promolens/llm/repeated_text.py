"""Remove long passages that occur more than once, by run-compressed text indexes.

Equal strings must meet in one index, without an index of the whole corpus.  Every string
of ``length`` bytes is therefore assigned to one anchor: the 64 bytes in it with the least
hash.  Equal strings have equal anchors, and neighbouring strings mostly share one.  The
strings of one anchor form a passage; passages whose anchor occurs once hold no repeats.
The others go by anchor into indexes of bounded size (``run_index``), whose matching
statistics say which strings start elsewhere as well.

Equal passages are counted and indexed once.  An anchor with too many different passages
for one index has its strings counted by digest instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.functions import arrow_udf

from promolens.llm.run_index import RunIndex
from promolens.llm.storage import marked, saved, table
from promolens.llm.words import mix, utf8

LENGTH = 200
#: Bytes of an anchor; ``length`` must be larger.
ANCHOR = 64
#: Strings looked at in one go.
SLICE = 1 << 20
#: Bytes of passages in one index, which takes about 150 times as much memory while it is built.
INDEX_BYTES = 1 << 20
#: Different passages of one anchor above which their strings are counted by digest.
CROWD = 2000
ROWS = 1 << 16


def _hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the 64 bytes from each position on."""
    if len(data) < ANCHOR:
        return np.zeros(0, np.uint64)
    h = mix(np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).astype(np.uint64))
    for gap in (8, 16, 32):
        h = h[:-gap] * np.uint64(0x9E3779B97F4A7C15) + h[gap:]
        h ^= h >> np.uint64(31)
    return mix(h)


def _least(h: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values."""
    count = len(h) - width + 1
    blocks = np.full(-(-len(h) // width) * width, np.uint64(2**64 - 1))
    blocks[:len(h)] = h
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:count], ahead[width - 1:width - 1 + count])


def passages(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(text, start, end, anchor) of the passages of consecutive texts, in slices.

    A passage is what the strings of ``length`` bytes with one anchor cover.
    """
    width = length - ANCHOR + 1
    place = np.uint64(2 * SLICE - 1)
    for at in range(0, len(data) - length + 1, SLICE):
        h = _hashes(data[at:at + SLICE + length - 1])
        # The lower bits hold the position, so that the first of equal anchors wins.
        least = _least((h & ~place) | np.arange(len(h), dtype=np.uint64), width)
        anchor = (least & place).astype(np.int64)
        changes = np.r_[True, anchor[1:] != anchor[:-1]]
        # Strings that run past the end of their text do not count.
        ends = offsets[(offsets > at) & (offsets < at + len(anchor) + length)] - at
        crossing = np.zeros(len(anchor) + length + 1, np.int64)
        np.add.at(crossing, np.maximum(ends - length + 1, 0), 1)
        np.add.at(crossing, ends, -1)
        inside = np.r_[False, np.cumsum(crossing)[:len(anchor)] == 0, False]
        begins = np.flatnonzero(inside[1:-1] & (changes | ~inside[:-2]))
        stops = np.flatnonzero(inside[1:-1] & (np.r_[changes[1:], True] | ~inside[2:]))
        yield (np.searchsorted(offsets, begins + at, "right") - 1, begins + at, stops + at + length,
               h[anchor[begins]].view(np.int64))


def _passages(docs: DataFrame, length: int) -> DataFrame:
    """(anchor, doc_id, twin, start, size, same) of every passage; ``same`` is a digest of its bytes."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch["text"])
            base = int(offsets[0])
            data, offsets = data[base:int(offsets[-1])], offsets - base
            view = memoryview(data)
            for text, start, end, anchor in passages(data, offsets, length):
                for k in range(0, len(text), ROWS):
                    part = slice(k, k + ROWS)
                    same = b"".join([hashlib.blake2b(view[a:b], digest_size=8).digest()
                                     for a, b in zip(start[part].tolist(), end[part].tolist())])
                    row = pa.array(text[part])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(anchor[part]), batch["doc_id"].take(row), batch["twin"].take(row),
                         pa.array(start[part] - offsets[text[part]]), pa.array((end - start)[part].astype(np.int32)),
                         pa.array(np.frombuffer(same, np.int64))],
                        ["anchor", "doc_id", "twin", "start", "size", "same"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(find, f"anchor bigint, doc_id {kind}, twin bigint, start bigint, size int, same bigint")


def _cut(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(anchor, same, passage) with the bytes of the passages ``wanted``."""
    @arrow_udf("array<binary>")
    def cut(texts: pa.Array, places: pa.Array) -> pa.Array:
        data, offsets = utf8(texts)
        return pa.array([[data[a + p["start"]:a + p["start"] + p["size"]].tobytes() for p in found]
                         for a, found in zip(offsets.tolist(), places.to_pylist())], pa.list_(pa.binary()))
    by_text = (wanted.groupBy(F.col("doc_id").alias("of"), F.col("twin").alias("like"))
               .agg(F.collect_list(F.struct("anchor", "same", "start", "size")).alias("places")))
    few = docs.where(marked(wanted, "doc_id", "twin"))   # the other texts need not move
    found = few.join(by_text, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("twin") == F.col("like")))
    # Rows that agree in id and text give the same bytes, so one of them is enough.
    pairs = found.select(F.explode(F.arrays_zip("places", cut("text", "places").alias("passage"))).alias("found"))
    return pairs.select("found.places.anchor", "found.places.same", "found.passage")


def _indexed(cut: DataFrame, length: int) -> DataFrame:
    """(anchor, same, first, last): what repeated strings cover, by indexes of whole anchors."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: list[tuple[int, int]] = []
        held: list[bytes] = []
        size = 0

        def found() -> pa.RecordBatch:
            passage, start, end = RunIndex(held).repeats(length)
            anchor, same = np.array(names, np.int64).T
            return pa.RecordBatch.from_arrays(
                [pa.array(anchor[passage]), pa.array(same[passage]), pa.array(start), pa.array(end)],
                ["anchor", "same", "first", "last"])

        for batch in batches:
            for anchor, same, passage in zip(*(batch[c].to_pylist() for c in ("anchor", "same", "passage"))):
                if size > INDEX_BYTES and anchor != names[-1][0]:
                    yield found()
                    names, held, size = [], [], 0
                names.append((anchor, same))
                held.append(passage)
                size += len(passage)
        if held:
            yield found()
    return (cut.repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(search, "anchor bigint, same bigint, first bigint, last bigint"))


def _counted(cut: DataFrame, length: int) -> DataFrame:
    """The same as ``_indexed``, by counting the digest of every string."""
    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, same, passage in zip(*(batch[c].to_pylist() for c in ("anchor", "same", "passage"))):
                count = len(passage) - length + 1
                digests = [hashlib.blake2b(passage[k:k + length], digest_size=16).digest() for k in range(count)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([anchor] * count, pa.int64()), pa.array([same] * count, pa.int64()),
                     pa.array(range(count), pa.int64()), pa.array(digests, pa.binary())],
                    ["anchor", "same", "first", "digest"])
    every = saved(cut.mapInArrow(strings, "anchor bigint, same bigint, first bigint, digest binary"), "strings")
    again = every.groupBy("digest").agg(F.count("*").alias("n")).where("n > 1").select("digest")
    return every.join(again, "digest", "left_semi").select("anchor", "same", "first", (F.col("first") + length).alias("last"))


def repeated_spans(docs: DataFrame, length: int = LENGTH, crowd: int = CROWD) -> DataFrame:
    """(doc_id, twin, spans): the bytes of each text that repeated strings cover.

    ``docs`` has doc_id, text and ``twin``, a hash that tells texts with one doc_id apart.
    Texts without such bytes have no row.  Spans may overlap.
    """
    found = _passages(docs, length)
    again = (found.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("same") != F.max("same")).alias("mixed"))
             .where("n > 1").select("anchor", "mixed"))
    places = saved(found.join(again, "anchor"), "passages")
    # Where all passages of an anchor are equal, each of them is a repeat as a whole.
    alone = places.where("not mixed").select("doc_id", "twin", F.col("start").alias("first"),
                                             (F.col("start") + F.col("size")).alias("last"))
    mixed = places.where("mixed").drop("mixed")
    texts = saved(mixed.groupBy("anchor", "same").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "twin", "start", "size")).alias("at")), "passage_texts")
    crowds = saved(texts.groupBy("anchor").agg(F.count("*").alias("texts")).where(F.col("texts") > crowd), "crowds")
    wanted = texts.select("anchor", "same", "at.*")
    if crowds.isEmpty():
        covered = _indexed(_cut(docs, wanted), length)
    else:
        covered = (_indexed(_cut(docs, wanted.join(crowds, "anchor", "left_anti")), length)
                   .union(_counted(_cut(docs, wanted.join(crowds, "anchor", "left_semi")), length)))
    covered = covered.union(texts.where("n > 1").select(
        "anchor", "same", F.lit(0).cast("long"), F.col("at.size").cast("long")))
    spans = mixed.join(covered, ["anchor", "same"]).select(
        "doc_id", "twin", (F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last")).alias("last"))
    return alone.union(spans).groupBy("doc_id", "twin").agg(F.collect_list(F.struct("first", "last")).alias("spans"))


def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, offsets = utf8(texts)
    rows = []
    for a, b, found in zip(offsets[:-1].tolist(), offsets[1:].tolist(), spans.to_pylist()):
        kept, at, runs = [], 0, 0
        for first, last in sorted((s["first"], s["last"]) for s in found or ()):
            if first > at or not runs:
                kept.append(data[a + at:a + first].tobytes())
                runs += 1
            at = max(at, last)
        kept.append(data[a + at:b].tobytes())
        left = b"".join(kept)
        rows.append({"kept": left, "n_removed": b - a - len(left), "n_spans": runs})
    return pa.array(rows, pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))


def remove_repeats(docs: DataFrame, length: int = LENGTH, crowd: int = CROWD) -> DataFrame:
    """Each row's text without what occurs more than once: (doc_id, n_bytes, n_removed, n_spans, kept).

    A byte goes if any string of ``length`` bytes covers it that also starts anywhere else, in
    the same text or another.  ``kept`` holds the other bytes, which need not be whole
    characters.  Null texts count as empty; texts shorter than ``length`` stay as they are.
    Repeated rows are copies of each other.  A missing doc_id is a value like others, and
    other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # Where doc_id names one row, a constant keeps the many rows of passages narrow.
    repeated = docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1")
    twin = F.lit(0).cast("long") if repeated.isEmpty() else F.xxhash64(text)
    docs = docs.select("doc_id", text.alias("text"), twin.alias("twin"))
    spans = saved(repeated_spans(docs, length, crowd), "spans")
    # Only texts that may lose something move to their spans.
    docs = docs.withColumn("touched", marked(spans, "doc_id", "twin"))
    spans = spans.toDF("of", "like", "spans")
    found = docs.where("touched").join(spans, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("twin") == F.col("like")), "left")
    # Called nondeterministic so that Spark evaluates it once for the three fields.
    without = arrow_udf(_without, "struct<kept: binary, n_removed: bigint, n_spans: bigint>").asNondeterministic()
    size, none = F.octet_length("text").cast("long").alias("n_bytes"), F.lit(0).cast("long")
    return (found.withColumn("rest", without("text", "spans"))
            .select("doc_id", size, "rest.n_removed", "rest.n_spans", "rest.kept")
            .union(docs.where("not touched").select("doc_id", size, none, none, F.encode("text", "UTF-8"))))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is left without passages of 200 bytes that occur again."""
    rest = remove_repeats(table(spark, folder, "documents"))
    return rest.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
