"""Score documents by cross-entropy difference between two n-gram language models.

A target model is counted on the documents called good, a background model on the whole
corpus.  Both interpolate bigram and unigram frequencies over the same vocabulary, so
their per-word losses differ only by what the texts say.  A document that the target
model predicts better than the background model resembles the good ones.

Every word and word pair has counts of its own, under a 64-bit key.  Documents are read
in blocks.  A block sends its different keys, packed by key range, to where that range is
counted, and gets the corpus counts back in the same order.  So no task and no driver
holds a whole model, and a frequent word is sent once a block, not once a document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from promolens.llm.storage import saved, table
from promolens.llm.words import WHITESPACE, Splitter, mix

#: Weight of the pair frequency against the word frequency, and counts added to every word.
PAIR_WEIGHT, ADDED = 0.6, 0.5
#: Consecutive rows of a file that make a block.
BLOCK = 2048
#: Bytes of text for each key range; more text makes more ranges, not larger ones.
RANGE_BYTES = 1 << 24

_WORD = np.uint64(1)    # the lowest bit of a key tells words from pairs
_REQUEST = "block long, start long, rows binary, part long, n long, keys binary, counts binary"
_REPLY = "block long, start long, rows binary, part long, n long, counts binary, vocabulary long, words long, good_words long"


def _pack(values: np.ndarray) -> bytes:
    """64-bit numbers, compressed with their high bytes together."""
    return pa.compress(values.reshape(-1, 1).view(np.uint8).T.tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes, n: int) -> np.ndarray:
    plain = pa.decompress(data, 8 * n, "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(plain, np.uint8).reshape(8, n).T).view(np.uint64).ravel()


def _keys(splitter: Splitter, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of words of each text; all different keys, sorted; and where in them are each
    word, the word before it and the pair.  Texts begin with a start mark."""
    sizes, keys = [np.zeros(0, np.int64)], [np.zeros((3, 0), np.uint64)]
    for words in splitter.slices(texts):
        before = np.r_[np.uint64(0), words.hash][:len(words.hash)]
        before[words.first[:-1][np.diff(words.first) > 0]] = 0
        pair = mix(before * np.uint64(3) + words.hash)
        keys.append(np.stack([words.hash | _WORD, before | _WORD, pair & ~_WORD]))
        sizes.append(np.diff(words.first))
    different, places = np.unique(np.concatenate(keys, axis=1).ravel(), return_inverse=True)
    return np.concatenate(sizes), different, places.reshape(3, -1)


def _requests(bits: int) -> Callable:
    """Each block's keys and their counts in it, one row for each key range.

    Counts are four rows: how often a key occurs and how often a word follows it, in all
    texts and in the good ones.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = Splitter(WHITESPACE)
        for batch in batches:
            if not batch.num_rows:
                continue
            block, row = (batch[c].to_numpy() for c in ("block", "row"))
            cuts = [0, *(np.flatnonzero(block[1:] != block[:-1]) + 1).tolist(), len(block)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                sizes, keys, (word, before, pair) = _keys(splitter, batch["text"].slice(a, b - a))
                if not len(keys):
                    continue
                marks = np.frombuffer(batch["good"][a].as_py() or bytes(BLOCK // 8), np.uint8)
                good = np.repeat(np.unpackbits(marks, bitorder="little")[row[a:b]] == 1, sizes)
                count = lambda *places: np.bincount(np.concatenate(places), minlength=len(keys))
                counts = np.stack([count(word, pair), count(before), count(word[good], pair[good]), count(before[good])])
                part = (keys >> np.uint64(64 - bits)).astype(np.int64)
                ends = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), len(keys)]
                rows = row[a:b].astype(np.int64).tobytes()
                out = [(int(block[a]), int(row[a]), None if i else rows, int(part[i]), j - i,
                        _pack(np.diff(keys[i:j], prepend=np.uint64(0))), _pack(counts[:, i:j].ravel()))
                       for i, j in zip(ends[:-1], ends[1:])]
                kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)],
                                                 ["block", "start", "rows", "part", "n", "keys", "counts"])
    return run


def _count(requests: pa.Table) -> pa.Table:
    """Replace the counts of one key range's requests by those of the whole corpus.

    The first row also has the range's number of different words and of words in all.
    """
    sizes = requests["n"].to_pylist()
    keys = np.concatenate([np.cumsum(_unpack(k.as_py(), n), dtype=np.uint64) for k, n in zip(requests["keys"], sizes)])
    different, places = np.unique(keys, return_inverse=True)
    totals = np.zeros((4, len(different)), np.int64)
    at = np.r_[0, np.cumsum(sizes)]
    for k, counts in enumerate(requests["counts"]):
        # A request has each key once.
        totals[:, places[at[k]:at[k + 1]]] += _unpack(counts.as_py(), 4 * sizes[k]).view(np.int64).reshape(4, -1)
    is_word = (different & _WORD == _WORD) & (totals[0] > 0)
    sums = [int(is_word.sum()), int(totals[0, is_word].sum()), int(totals[2, is_word].sum())]
    replies = [_pack(totals[:, places[a:b]].ravel()) for a, b in zip(at[:-1], at[1:])]
    out = requests.select(["block", "start", "rows", "part", "n"]).append_column("counts", pa.array(replies, pa.binary()))
    for name, value in zip(("vocabulary", "words", "good_words"), sums):
        out = out.append_column(name, pa.array([value] + [0] * (len(sizes) - 1), pa.int64()))
    return out


def _losses(vocabulary: int, words: int, good_words: int) -> Callable:
    """Score the texts of a block with the corpus counts of its keys."""
    def mean_loss(n, followed, total, sizes, word, before, pair):
        together = n[pair] / np.maximum(followed[before], 1)
        alone = (n[word] + ADDED) / (total + ADDED * vocabulary)
        sums = np.r_[0, np.cumsum(-np.log(PAIR_WEIGHT * together + (1 - PAIR_WEIGHT) * alone))]
        ends = np.r_[0, np.cumsum(sizes)]
        return np.diff(sums[ends]) / np.maximum(sizes, 1)

    def run(docs: pa.Table, replies: pa.Table) -> pa.Table:
        splitter = Splitter(WHITESPACE)
        docs = docs.sort_by("row").combine_chunks()
        row = docs["row"].to_numpy()
        n_words, target, background = np.zeros(len(row), np.int64), np.zeros(len(row)), np.zeros(len(row))
        parts: dict[int, list] = {}
        for reply in replies.sort_by("part").select(["start", "rows", "n", "counts"]).to_pylist():
            parts.setdefault(reply["start"], []).append(reply)
        for found in parts.values():
            at = np.searchsorted(row, np.frombuffer(found[0]["rows"], np.int64))
            sizes, keys, places = _keys(splitter, docs["text"].take(pa.array(at)).combine_chunks())
            counts = np.concatenate([_unpack(r["counts"], 4 * r["n"]).view(np.int64).reshape(4, -1) for r in found], axis=1)
            if counts.shape[1] != len(keys):
                raise ValueError("the documents changed while they were scored")
            n_words[at] = sizes
            background[at] = mean_loss(counts[0], counts[1], words, sizes, *places)
            target[at] = mean_loss(counts[2], counts[3], good_words, sizes, *places)
        return pa.table([docs["doc_id"], pa.array(n_words), pa.array(target), pa.array(background)],
                        ["doc_id", "n_words", "target_loss", "background_loss"])
    return run


def relevance(docs: DataFrame, good: DataFrame) -> DataFrame:
    """Losses of each row of ``docs``: (doc_id, n_words, target_loss, background_loss).

    The target model is counted on the documents whose doc_id is in ``good``.  Losses are
    means over a text's words, in nats; texts without words have losses of zero.  ``docs``
    must be read from Parquet files, whose row numbers tell the blocks.
    """
    at = F.col("_metadata.row_index")
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"), (at % BLOCK).alias("row"),
                       F.xxhash64("_metadata.file_path", F.floor(at / BLOCK)).alias("block"))
    # One bit a document, so that finding the good ones moves ids and not texts.
    marks = saved(docs.select("doc_id", "block", "row").join(good.select("doc_id"), "doc_id", "left_semi")
                  .groupBy("block").agg(F.substring(F.bitmap_construct_agg("row"), 1, BLOCK // 8).alias("good")), "good")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(1, (size // RANGE_BYTES).bit_length())
    requests = docs.join(marks, "block", "left").select("block", "row", "text", "good").mapInArrow(_requests(bits), _REQUEST)
    replies = saved(requests.groupBy("part").applyInArrow(_count, _REPLY), "counts")
    totals = replies.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("vocabulary", "words", "good_words"))).first()
    schema = StructType([StructField("doc_id", docs.schema["doc_id"].dataType), StructField("n_words", LongType()),
                         StructField("target_loss", DoubleType()), StructField("background_loss", DoubleType())])
    return (docs.groupBy("block").cogroup(replies.drop("vocabulary", "words", "good_words").groupBy("block"))
            .applyInArrow(_losses(*totals), schema))


def document_relevance(spark: SparkSession, folder: str) -> DataFrame:
    """How much better than the whole corpus the documents labelled good predict each document.

    ``difference`` is target loss less background loss: the lower, the more a document
    reads like the good ones.
    """
    scored = relevance(table(spark, folder, "documents"), table(spark, folder, "labels").where("quality = 1"))
    return scored.withColumn("difference", F.col("target_loss") - F.col("background_loss"))
