"""Token-id files: documents as ids of a given tokenizer, in compressed blocks.

The files are Parquet.  A row is a block of consecutive documents with their ids as a
Re-Pair grammar (see ``grammar``): the symbols of all documents, where each document's
symbols end, the rules, and how many tokens come before the block in its part.  Parts
follow each other in doc_id order.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import (ArrayType, BinaryType, BooleanType, IntegerType, LongType, StructField,
                               StructType)
from tokenizers import Tokenizer

from promolens.llm.grammar import Grammar, compress
from promolens.llm.storage import saved, table
from promolens.llm.words import WHITESPACE, Splitter, Words, utf8
from promolens.session import run_dir

END_ID = 2
#: Tokens after which a block is closed; a longer document makes a longer block.
BLOCK = 1 << 19
#: Text encoded in one go, and words remembered from earlier texts.
SLICE_BYTES, REMEMBERED = 4 << 20, 800_000

#: Letters that no Unicode normalization changes, then ASCII punctuation without apostrophe and ``<``.
#: One line each; other words leave the first group empty.
_PLAIN = re.compile(r"(?:([A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u00FF]+)([!-&(-/:;=-@\[-`{-~]*)|[^\n]*)\n")
#: Byte-level vocabularies write printable bytes as themselves and the others, in order, from U+0100 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_LETTERS = np.arange(256, dtype="<u4")
_BYTE_LETTERS[sorted(set(range(256)) - set(_PRINTABLE))] = np.arange(0x100, 0x200 - len(_PRINTABLE))


class Encoder:
    """Encodes texts with a ``tokenizers`` vocabulary.

    ``words_apart`` is for vocabularies that drop white space, lower-case, and part letters
    from punctuation but for contractions after an apostrophe: a text's ids are then
    those of its words one after the other.  Every different word is encoded once and
    recognised by its 64-bit hash, which is several times faster than encoding texts.
    """

    def __init__(self, definition: str, words_apart: bool):
        self.tokenizer = Tokenizer.from_str(definition)
        self.words_apart = words_apart
        self.splitter = Splitter(WHITESPACE, fold=False)
        self._forget()

    def _forget(self) -> None:
        self.count = 0
        self.known = np.zeros(0, np.uint64), np.zeros(0, np.int32)   # hashes in order, and their entries
        self.parts: dict[str, tuple[int, ...]] = {}   # tuples of numbers cost the garbage collector nothing
        self.look = np.zeros(1 << 21, np.int32)        # entry last seen for the hash's leading bits
        self.hash = np.zeros(REMEMBERED, np.uint64)    # by entry, from 1
        self.again = np.zeros(REMEMBERED, bool)        # whether later texts had the word too
        self.start = np.zeros(REMEMBERED + 1, np.int64)
        self.ids = np.zeros(1 << 20, np.uint32)

    def _make_room(self, more: int) -> None:
        """Forget the words that did not come again, or all where that leaves too little room."""
        hashes, entries = self.known
        start, ids, often = self.start, self.ids, self.again[entries]
        hashes, entries = hashes[often], entries[often]
        self._forget()
        if len(entries) > REMEMBERED // 2 or len(entries) + more + 1 >= REMEMBERED:
            if more + 1 >= REMEMBERED:   # one text of that many words
                self.hash, self.again = np.zeros(more + 2, np.uint64), np.zeros(more + 2, bool)
                self.start = np.zeros(more + 3, np.int64)
            return
        self.count = n = len(entries)
        self.known = hashes, np.arange(1, n + 1, dtype=np.int32)
        self.hash[1:n + 1] = hashes
        sizes = start[entries + 1] - start[entries]
        self.start[2:n + 2] = np.cumsum(sizes)
        self.ids = ids[_ranges(start[entries], sizes)]

    def slices(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All ids of some texts, and how many each text has; slices follow each other."""
        if not self.words_apart:
            _, offsets = utf8(texts)
            at = 0
            while at < len(texts):
                to = int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1
                to = min(max(to, at + 1), len(texts))
                found = [e.ids for e in self.tokenizer.encode_batch_fast(
                    texts.slice(at, to - at).fill_null("").to_pylist(), add_special_tokens=False)]
                yield np.array([i for ids in found for i in ids], np.uint32), np.array([len(i) for i in found], np.int64)
                at = to
            return
        for words in self.splitter.slices(texts):
            entry = self._entries(words)
            start = self.start[entry]
            n = self.start[entry + 1] - start
            yield self.ids[_ranges(start, n)], np.diff(np.r_[0, np.cumsum(n)][words.first])

    def _entries(self, words: Words) -> np.ndarray:
        """Each word's entry, encoding the words not seen before."""
        place = (words.hash >> np.uint64(43)).astype(np.int64)
        entry = self.look[place]
        seen = self.hash[entry] == words.hash
        self.again[entry[seen]] = True
        unseen = np.flatnonzero(~seen)
        if not len(unseen):
            return entry
        hashes, first, back = np.unique(words.hash[unseen], return_index=True, return_inverse=True)
        known, entries = self.known
        place_in = np.searchsorted(known, hashes)
        old = np.r_[known, np.uint64(0)][place_in] == hashes
        at = np.where(old, np.r_[entries, np.int32(0)][place_in], 0)
        self.again[at] = True
        new = np.flatnonzero(at == 0)
        if self.count + len(new) + 1 >= len(self.hash):
            self._make_room(len(np.unique(words.hash)))
            return self._entries(words)
        if len(new):
            where = unseen[first[new]]
            found = self._encode(words.text, words.start[where], words.end[where])
            low = self.count + 1
            self.count += len(new)
            at[new] = np.arange(low, low + len(new))
            self.known = (np.insert(known, place_in[new], hashes[new]),
                          np.insert(entries, place_in[new], at[new]))
            self.hash[low:low + len(new)] = hashes[new]
            ends = self.start[low] + np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))
            if ends[-1] > len(self.ids):
                self.ids = np.r_[self.ids, np.zeros(max(len(self.ids), int(ends[-1])), np.uint32)]
            self.ids[self.start[low]:ends[-1]] = np.fromiter(chain.from_iterable(found), np.uint32)
            self.start[low + 1:low + len(new) + 1] = ends
        self.look[place[unseen[first]]] = at
        entry[unseen] = at[back]
        return entry

    def _encode(self, text: np.ndarray, start: np.ndarray, end: np.ndarray) -> list[Sequence[int]]:
        """Ids of single words; plain ones go straight to the vocabulary's merges."""
        sizes = end - start + 1
        lines = text[np.minimum(_ranges(start, sizes), len(text) - 1)]
        lines[np.cumsum(sizes) - 1] = 0x0A
        words = lines.tobytes().decode()
        plain = _PLAIN.findall(words)
        # What lower-casing does to the bytes of plain words; sharp s, C3 9F, stays.
        capital = (lines >= 0x41) & (lines <= 0x5A)
        capital[1:] |= (lines[:-1] == 0xC3) & (lines[1:] < 0x9F)
        lines[capital] += 0x20
        spelled = np.where(lines == 0x0A, np.uint32(0x0A), _BYTE_LETTERS[lines]).tobytes().decode("utf-32-le").split("\n")
        if len(self.parts) > 50_000:
            self.parts.clear()
        parts, model = self.parts, self.tokenizer.model
        out, rest = [], []
        for (letters, marks), word in zip(plain, spelled):
            if not letters:
                rest.append(len(out))
                out.append(())
                continue
            if marks:
                word = word[:-len(marks)]
            if (ids := parts.get(word)) is None:
                ids = parts[word] = tuple([t.id for t in model.tokenize(word)])
            if marks:
                if (more := parts.get(marks)) is None:
                    more = parts[marks] = tuple([t.id for t in model.tokenize(marks)])
                ids = ids + more
            out.append(ids)
        if rest:
            words = words.split("\n")
            for k, found in zip(rest, self.tokenizer.encode_batch_fast([words[k] for k in rest], add_special_tokens=False)):
                out[k] = found.ids
        return out


def _ranges(start: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indexes of consecutive ranges, one range after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(start - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


_encoders: dict[tuple[str, bool], Encoder] = {}   # one per Python worker, so that tasks share remembered words


def _blocks(definition, words_apart: bool, end_id: int, names: list[str]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = definition.value, words_apart
        if key not in _encoders:
            _encoders.clear()
            _encoders[key] = Encoder(*key)
        encoder = _encoders[key]
        vocabulary = max(encoder.tokenizer.get_vocab_size(), end_id + 1)
        part = TaskContext.get().partitionId()
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []
        size = before = 0

        def block() -> pa.RecordBatch:
            keys = pa.concat_arrays([k for k, _, _ in held])
            ids, counts = (np.concatenate([h[i] for h in held]) for i in (1, 2))
            symbols, ends, left, right = compress(ids, np.cumsum(counts), vocabulary)
            one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([before], pa.int64()), pa.array([len(ids)], pa.int64()),
                 one(keys), one(pa.array(ends.astype(np.int64))), pa.array([vocabulary], pa.int32()),
                 pa.array([left.tobytes()], pa.binary()), pa.array([right.tobytes()], pa.binary()),
                 pa.array([symbols.dtype == np.uint16]), pa.array([symbols.tobytes()], pa.large_binary()).cast(pa.binary())],
                names)

        for batch in batches:
            at = 0
            for ids, counts in encoder.slices(batch.column(1)):
                closed = np.insert(ids, np.cumsum(counts), end_id)
                counts = counts + 1
                first = np.r_[0, np.cumsum(counts)]
                row = 0
                while row < len(counts):
                    stop = int(np.searchsorted(first, first[row] + BLOCK - size, "left"))
                    stop = min(max(stop, row + 1), len(counts))
                    # Taking copies the ids, so that the batch with its texts can go.
                    held.append((batch.column(0).take(pa.array(range(at + row, at + stop))), closed[first[row]:first[stop]],
                                 counts[row:stop]))
                    size += int(first[stop] - first[row])
                    row = stop
                    if size >= BLOCK:
                        yield block()
                        before += size
                        held, size = [], 0
                at += len(counts)
        if held:
            yield block()
        held = []
        pa.default_memory_pool().release_unused()   # the worker lives on between tasks
    return run


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, words_apart: bool = False,
                 end_id: int = END_ID) -> None:
    """Write the token ids of every text, each closed by ``end_id``, to the new folder ``path``.

    Documents go in ascending doc_id order, nulls first; rows that share a doc_id are
    ordered by a hash of their text.  Null counts as empty, which leaves the end id.
    Other columns are ignored.  ``words_apart``: see ``Encoder``.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    kind = docs.schema["doc_id"].dataType
    schema = StructType([
        StructField("part", IntegerType()), StructField("before", LongType()), StructField("n_tokens", LongType()),
        StructField("doc_ids", ArrayType(kind)), StructField("ends", ArrayType(LongType())),
        StructField("vocabulary", IntegerType()), StructField("left", BinaryType()),
        StructField("right", BinaryType()), StructField("narrow", BooleanType()), StructField("symbols", BinaryType())])
    order = [F.col("doc_id"), F.xxhash64("text")]
    (docs.select("doc_id", F.col("text").cast("string").alias("text"))
     .repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(_blocks(definition, words_apart, end_id, schema.names), schema)
     .write.option("compression", "zstd").parquet(path))


def _documents(with_ids: bool, names: list[str]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch.column(name)[k] for name in batch.schema.names}
                wide = [np.frombuffer(row[side].as_py(), np.uint32) for side in ("left", "right")]
                grammar = Grammar(row["vocabulary"].as_py(), *wide)
                symbols = np.frombuffer(row["symbols"].as_py(), np.uint16 if row["narrow"].as_py() else np.uint32)
                ends = row["ends"].values.to_numpy()
                sums = np.r_[0, np.cumsum(grammar.lengths(symbols))]
                ids = grammar.expand(symbols)
                first = np.r_[0, sums[ends]]
                sums_of = [zlib.crc32(ids[a:b]) for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
                n = len(ends)
                columns = [row["doc_ids"].values, pa.array(np.full(n, row["part"].as_py(), np.int32)),
                           pa.array(first[:-1] + row["before"].as_py()), pa.array(np.diff(first)),
                           pa.array(sums_of, pa.int64())]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids.astype(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, names)
    return run


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Every document of token files: (doc_id, start, n_tokens, ids_crc32, ids).

    ``start`` counts the tokens of all documents before it; ``ids_crc32`` is the unsigned
    CRC-32 of its ids as little-endian 32-bit integers.  Without ``with_ids`` the ids are
    decoded and summed up, but not returned.
    """
    blocks = spark.read.parquet(path)
    fields = [StructField("doc_id", blocks.schema["doc_ids"].dataType.elementType), StructField("part", IntegerType()),
              StructField("within", LongType()), StructField("n_tokens", LongType()),
              StructField("ids_crc32", LongType())] + [StructField("ids", ArrayType(IntegerType()))] * with_ids
    # One row per part: their running sum is small whatever the corpus.
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    parts = saved(parts.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("earlier")),
                  "token_parts")
    found = blocks.drop("n_tokens").mapInArrow(_documents(with_ids, [f.name for f in fields]), StructType(fields))
    return found.join(parts, "part").select(
        "doc_id", (F.col("earlier") + F.col("within")).alias("start"), "n_tokens", "ids_crc32",
        *["ids"] * with_ids)


def read_token_range(spark: SparkSession, path: str, first: int, last: int) -> np.ndarray:
    """Tokens ``first:last`` of the whole corpus, from only the blocks and symbols that hold them."""
    blocks = spark.read.parquet(path)
    order = Window.orderBy("part", "before")
    small = blocks.select("part", "before", "n_tokens").withColumn("start", F.sum("n_tokens").over(order) - F.col("n_tokens"))
    wanted = small.where((F.col("start") < last) & (F.col("start") + F.col("n_tokens") > first)).drop("n_tokens")
    out = []
    for row in blocks.join(wanted, ["part", "before"]).orderBy("start").toLocalIterator():
        grammar = Grammar(row.vocabulary, *(np.frombuffer(side, np.uint32) for side in (row.left, row.right)))
        symbols = np.frombuffer(row.symbols, np.uint16 if row.narrow else np.uint32)
        out.append(grammar.tokens(symbols, max(0, first - row.start), min(row.n_tokens, last - row.start)))
    return np.concatenate(out) if out else np.zeros(0, np.uint32)


def default_tokenizer() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def tokenized_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the documents table as token files and list its documents from them."""
    path = run_dir(spark, "tokens")
    write_tokens(table(spark, folder, "documents"), path, tokenizer_file or default_tokenizer(), words_apart=True)
    return read_tokens(spark, path, with_ids=False)
