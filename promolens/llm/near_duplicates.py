"""Near-duplicate documents: SetSketch candidates, confirmed on full shingle sets.

A document is its set of n-word shingles.  A SetSketch keeps, per register, the
minimum of an exponentially distributed hash over the set, truncated to exponentially
spaced values.  Sketches of parts merge by maximum, and the registers of similar sets
agree.  Documents whose registers agree over a whole band become candidates; a joint
likelihood of the agreeing, larger and smaller registers drops hopeless candidates;
the rest is decided by the exact Jaccard similarity of the full sets.

Documents with equal sets are one class from the start, and only its smallest document
is compared with others.  Candidates of a bucket are first compared with its smallest
document.  Where this leaves a bucket in several components, the documents outside the
largest one are compared with the whole bucket in blocks.  So every candidate pair is
either already connected or has been decided, and no pair is emitted unless it is a link.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from promolens.llm.components import connected_components
from promolens.llm.storage import saved, table
from promolens.llm.words import WHITESPACE, Splitter, mix, shingle_sets

REGISTERS = 96
BAND = 4                 # registers in a band: a pair at 0.8 shares none of 24 bands in 3 of a million cases
BASE = 1.02              # ratio of neighbouring register values
RATE = 20.0
TOP = (1 << 16) - 2
#: Drop a candidate when its registers are e^20 times likelier at some lower similarity.
HOPELESS = 20.0
#: Documents compared with each other in one block of a large bucket.
BLOCK = 1000
#: Bits of the map that marks documents whose full sets are needed.  It stays at 8 MB; more
#: documents than bits only mean that sets are made which the joins then drop.
MARKS = 1 << 26

_FACTORS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """One row of registers per shingle set; an empty set has zeros."""
    sizes = np.array([len(s) for s in sets], np.int64)
    registers = np.zeros((len(sets), REGISTERS), np.uint16)
    full = np.flatnonzero(sizes)
    if not len(full):
        return registers
    shingles = np.concatenate([sets[i] for i in full])
    starts = np.r_[0, np.cumsum(sizes[full])[:-1]]
    for j, factor in enumerate(_FACTORS):
        least = np.minimum.reduceat(shingles * factor, starts)
        exponential = -np.log1p(-(least + 0.5) / 2.0 ** 64) / RATE
        registers[full, j] = np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, TOP + 1)
    return registers


def _band_keys(registers: np.ndarray) -> np.ndarray:
    """A hash per band of each row of registers, different for each band."""
    wide = registers.astype(np.uint64).reshape(len(registers), -1, BAND)
    h = np.arange(wide.shape[1], dtype=np.uint64)[None, :] + np.zeros((len(registers), 1), np.uint64)
    for k in range(BAND):
        h = mix(h + wide[:, :, k])
    return h.view(np.int64)


def likely(equal: np.ndarray, larger: np.ndarray, smaller: np.ndarray,
           n: np.ndarray, m: np.ndarray, percent: int) -> np.ndarray:
    """Whether register counts of two sets of n and m shingles leave room for the similarity.

    ``larger`` counts registers in which the first set's value is the larger.  The
    joint log-likelihood is taken over a grid of similarities the set sizes allow.
    """
    u, v = n / (n + m), m / (n + m)
    most = np.minimum(u, v) / np.maximum(u, v)
    step = (BASE - 1) / BASE
    over = lambda x: -np.log1p(-np.clip(x, 1e-12, 1) * step) / np.log(BASE)

    def at(similarity):
        p, q = over(u - v * similarity), over(v - u * similarity)
        return (larger * np.log(p) + smaller * np.log(q)
                + equal * np.log(np.clip(1 - p - q, 1e-12, 1)))

    wanted = np.minimum(most, percent / 100)
    best = np.max([at(wanted * k / 16) for k in range(17)], axis=0)
    return (100 * most >= percent - 1e-9) & (best - at(wanted) <= HOPELESS)


def _likely_pairs(percent: int) -> Callable:
    @arrow_udf("boolean")
    def keep(a: pa.Array, b: pa.Array, n: pa.Array, m: pa.Array) -> pa.Array:
        if not len(a):
            return pa.array([], pa.bool_())
        x, y = (np.frombuffer(b"".join(c.to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in (a, b))
        return pa.array(likely((x == y).sum(1), (x > y).sum(1), (x < y).sum(1),
                               n.to_numpy(zero_copy_only=False), m.to_numpy(zero_copy_only=False), percent))
    return keep


def similar(common: int, n: int, m: int, percent: int) -> bool:
    return 100 * common >= percent * (n + m - common)


def _linked(percent: int) -> Callable:
    @arrow_udf("boolean")
    def link(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(a, b):
            x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
            out.append(similar(len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y), percent))
        return pa.array(out, pa.bool_())
    return link


def _sketch_batches(words: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = Splitter(WHITESPACE)
        for batch in batches:
            at = 0
            for part in splitter.slices(batch.column(1)):
                sets = shingle_sets(part, words)
                registers = sketch(sets)
                marks = [(int(s.sum(dtype=np.uint64)), int(mix(s).sum(dtype=np.uint64))) for s in sets]
                mark = np.array(marks, np.uint64).reshape(-1, 2).view(np.int64)
                keys = _band_keys(registers)
                columns = [batch.column(0).slice(at, len(sets)), pa.array([len(s) for s in sets], pa.int64()),
                           pa.array(mark[:, 0]), pa.array(mark[:, 1]),
                           pa.array([r.tobytes() for r in registers], pa.binary()),
                           pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * keys.shape[1],
                                                    pa.array(keys.ravel()))]
                at += len(sets)
                yield pa.RecordBatch.from_arrays(columns, ["id", "n", "mark", "mark2", "registers", "bands"])
    return run


def _set_batches(words: int, wanted) -> Callable:
    """Full shingle sets of the texts whose place is marked in the ``wanted`` bitmap."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter, bits = Splitter(WHITESPACE), wanted.value
        for batch in batches:
            place = batch.column(2).to_numpy()
            batch = batch.filter(pa.array((bits[place >> 5] >> (place & 31)) & 1 == 1))
            at = 0
            for part in splitter.slices(batch.column(1)):
                sets = shingle_sets(part, words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(sets)), pa.array([s.tobytes() for s in sets], pa.binary())],
                    ["id", "shingles"])
                at += len(sets)
    return run


def _runs(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Rows of sorted batches, by runs of equal values in the first columns."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(keys)]
        change = np.any([v[1:] != v[:-1] for v in values], axis=0)
        cuts = [0, *(np.flatnonzero(change) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:]):
            key = tuple(v[a] for v in values)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def _hopeful(percent: int) -> Callable:
    """Of each block, the documents with a likely partner in another component.

    Only the rows marked ``turn`` are compared with the others.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _runs(batches, 3):
            component = np.unique(block["component"].to_numpy(), return_inverse=True)[1]
            turns = np.flatnonzero(block["turn"].to_numpy())
            if component.max() == 0 or not len(turns):
                continue
            registers = np.frombuffer(b"".join(block["registers"].to_pylist()), np.uint16).reshape(-1, REGISTERS)
            n = block["n"].to_numpy()
            found = np.zeros(len(n), bool)
            for i in turns:
                x = registers[i]
                ok = (component != component[i]) & likely(
                    (registers == x).sum(1), (registers < x).sum(1), (registers > x).sum(1), n[i], n, percent)
                if ok.any():
                    found |= ok
                    found[i] = True
            if found.any():
                kept = block.select(["key", "low", "high", "turn", "id", "component"]).filter(pa.array(found))
                yield from kept.combine_chunks().to_batches()
    return run


def _block_links(percent: int) -> Callable:
    """Pairs of components that a block links, one for each pair joined."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _runs(batches, 3):
            component = np.unique(block["component"].to_numpy(), return_inverse=True)[1]
            turns = np.flatnonzero(block["turn"].to_numpy())
            if component.max() == 0 or not len(turns):
                continue
            sets = [np.frombuffer(s, np.uint64) for s in block["shingles"].to_pylist()]
            n = np.array([len(s) for s in sets])
            starts = np.r_[0, np.cumsum(n)[:-1]]
            vocabulary, codes = np.unique(np.concatenate(sets), return_inverse=True)
            mine = np.zeros(len(vocabulary), bool)
            links = []
            for i in turns:
                own = codes[starts[i]:starts[i] + n[i]]
                mine[own] = True
                common = np.add.reduceat(mine[codes], starts, dtype=np.int64)
                mine[own] = False
                near = np.flatnonzero((100 * common >= percent * (n + n[i] - common)) & (component != component[i]))
                for c in np.unique(component[near]):
                    links.append((i, near[component[near] == c][0]))
                    component[component == c] = component[i]
            if links:
                named = block["component"].combine_chunks()
                a, b = np.array(links).T
                yield pa.RecordBatch.from_arrays([named.take(pa.array(a)), named.take(pa.array(b))], ["a", "b"])
    return run


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Every row's near-duplicate component: (doc_id, n_shingles, component_id, kept).

    Two documents are linked when the Jaccard similarity of their sets of ``words``-word
    shingles is at least ``percent`` hundredths.  Words are runs of anything but ASCII
    white space, with A-Z lower-cased; a shorter text is one shingle of all its words.
    ``component_id`` is the smallest doc_id that links reach, and ``kept`` marks it.

    Texts that are null, empty or blank are linked with nothing.  Rows that share a
    doc_id count as one document with several texts.  Rows without a doc_id form no
    links: their component_id is null, and they are kept.  Other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType
    docs = docs.select(F.col("doc_id").alias("id"), F.col("text").cast("string").alias("text"))
    schema = StructType([
        StructField("id", kind), *(StructField(c, LongType()) for c in ("n", "mark", "mark2")),
        StructField("registers", BinaryType()), StructField("bands", ArrayType(LongType()))])
    sketches = saved(docs.mapInArrow(_sketch_batches(words), schema), "sketches")

    # Equal sets are one class, which its smallest document stands for.
    some = sketches.where("n > 0 and id is not null")
    same = ["n", "mark", "mark2"]
    leads = saved(some.groupBy(*same).agg(F.min("id").alias("id"), F.first("registers").alias("registers"),
                                          F.first("bands").alias("bands")), "leads")
    owned = some.select("id", *same).join(leads.select(*same, F.col("id").alias("lead")), same).select("id", "lead")
    homes = saved(owned.groupBy("id").agg(F.min("lead").alias("home"), F.max("lead").alias("last")), "homes")
    # A document with several texts links their classes.
    texts = owned.join(homes.where("home <> last"), "id").where("lead <> home").select(F.col("lead").alias("id"), "home")

    rows = leads.select("id", F.explode("bands").alias("key"))
    buckets = rows.groupBy("key").agg(F.min("id").alias("lead"), F.count("*").alias("size")).where("size > 1")
    members = saved(rows.join(buckets, "key"), "buckets")

    registers = leads.select("id", "n", "registers")
    others = registers.toDF("lead", "m", "registers2")
    pairs = members.where("id <> lead").select("id", "lead").distinct()
    pairs = saved(pairs.join(registers, "id").join(others, "lead")
                  .where(_likely_pairs(percent)("registers", "registers2", "n", "m")).select("id", "lead"), "pairs")

    def full_sets(ids: DataFrame) -> DataFrame:
        """Sets of at least the documents in ``ids``, without shuffling any text."""
        place = F.pmod(F.xxhash64("id"), F.lit(MARKS))
        marks = (ids.select(place.alias("place")).groupBy((F.col("place") / 32).cast("int").alias("word"))
                 .agg(F.bit_or(F.expr("shiftleft(1, cast(place % 32 as int))")).alias("bits")).toArrow())
        bitmap = np.zeros(MARKS // 32, np.int32)
        bitmap[marks["word"].to_numpy()] = marks["bits"].to_numpy()
        return docs.select("id", "text", place.alias("place")).where("id is not null").mapInArrow(
            _set_batches(words, docs.sparkSession.sparkContext.broadcast(bitmap)),
            StructType([StructField("id", kind), StructField("shingles", BinaryType())]))

    sets = saved(full_sets(pairs.select("id").union(pairs.select("lead"))), "sets")
    links = saved(pairs.join(sets, "id").join(sets.toDF("lead", "shingles2"), "lead")
                  .where(_linked(percent)("shingles", "shingles2")).select("id", "lead").union(texts), "links")
    found = connected_components(links)

    # What is still apart in a bucket of three or more is compared in blocks.  The documents outside the
    # bucket's largest component take turns; each block holds some of them and a part of the bucket.
    apart = members.where("size > 2").join(found, "id", "left").select(
        "key", "id", F.coalesce("component", "id").alias("component"))
    several = (apart.groupBy("key", "component").agg(F.count("*").alias("n")).groupBy("key")
               .agg(F.sum("n").alias("size"), F.max("n").alias("most"), F.max_by("component", F.struct("n", "component")).alias("largest"))
               .where("size > most"))
    blocks = lambda rows: F.ceil(rows / BLOCK).cast("int")
    apart = (apart.join(several, "key").withColumn("lows", blocks(F.col("size") - F.col("most")))
             .withColumn("highs", blocks(F.col("size"))))
    own = lambda parts: F.pmod(F.xxhash64("id"), F.col(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.col(parts) - 1))
    columns = lambda low, high, turn: ["key", low.alias("low"), high.alias("high"), F.lit(turn).alias("turn"), "id", "component"]
    apart = (apart.select(*columns(every("lows"), own("highs"), False))
             .union(apart.where("component <> largest").select(*columns(own("lows"), every("highs"), True))))
    block = ["key", "low", "high"]
    hopeful = saved(apart.join(registers, "id").select(*apart.columns, "n", "registers")
                    .repartition(*block).sortWithinPartitions(*block).mapInArrow(_hopeful(percent), apart.schema), "hopeful")
    placed = (homes.join(found.toDF("home", "component"), "home", "left")
              .select("id", F.coalesce("component", "home").alias("component")))
    if not hopeful.isEmpty():
        joined = saved(hopeful.join(full_sets(hopeful.select("id")), "id").select(*apart.columns, "shingles")
                       .repartition(*block).sortWithinPartitions(*block)
                       .mapInArrow(_block_links(percent), StructType([StructField("a", kind), StructField("b", kind)])), "links")
        if not joined.isEmpty():
            roots = connected_components(joined).toDF("component", "root")
            placed = placed.join(roots, "component", "left").select("id", F.coalesce("root", "component").alias("component"))

    return (sketches.select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"))
            .join(placed.withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate component, all columns kept.

    The document with the smallest doc_id stays, with all of its texts if its doc_id has
    several.  Rows that repeat both stay once; rows without a doc_id all stay.
    """
    kept = near_duplicates(docs, words, percent).where("kept and doc_id is not null").select("doc_id").distinct()
    return (docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(docs.columns)
            .union(docs.where("doc_id is null")))


def near_duplicate_documents(spark, folder: str) -> DataFrame:
    """Near-duplicate components of the documents table on three-word shingles at 0.85."""
    return near_duplicates(table(spark, folder, "documents"), words=3, percent=85)
