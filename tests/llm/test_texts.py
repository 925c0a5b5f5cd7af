"""Decontamination, mixing, token files and the archive on small made-up corpora."""

import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from promolens.llm import tokens
from promolens.llm.archive import read_catalog, read_records, write_archive
from promolens.llm.decontamination import find_benchmark_text, without_benchmark_documents, without_benchmark_spans
from promolens.llm.grammar import Grammar, compress
from promolens.llm.mixing import mix_sources, source_targets, take_mix
from promolens.llm.tokens import default_tokenizer, read_token_range, read_tokens, write_tokens
from promolens.llm.words import WHITESPACE, Splitter
from promolens.session import run_dir
from tests.llm.corpus import documents, frame


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("slice_bytes", [1 << 20, 300])
def test_benchmark_text_equals_a_plain_search(spark, slice_bytes):
    rows = documents()
    items = [(7, rows[4][1]), (11, rows[5][1].replace(" ", "; ").upper()), (12, "One"), (13, ""), (14, None), (7, rows[4][1]),
             (None, rows[6][1])]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = {r.doc_id: r.hits for r in find_benchmark_text(frame(spark), benchmark, "hits", 10, slice_bytes).collect()}
    for row in rows:
        own, hit, names = words(row[1]), set(), set()
        for name, text in items:
            item = words(text)
            n = min(10, len(item))
            windows = {tuple(item[i:i + n]) for i in range(len(item) - n + 1)} if n else set()
            for i in range(len(own) - n + 1):
                if tuple(own[i:i + n]) in windows:
                    hit |= set(range(i, i + n))
                    names |= {str(name)} if name is not None else set()
        got = found[row[0]]
        assert got.n_words == len(own)
        assert {i for s in got.spans for i in range(s.first, s.last)} == hit
        assert got.items == sorted(names)
    clean = without_benchmark_documents(frame(spark), benchmark)
    assert clean.columns == frame(spark).columns
    assert clean.count() == sum(not found[r[0]].spans for r in rows)
    cut = find_benchmark_text(without_benchmark_spans(frame(spark), benchmark), benchmark, "hits")
    assert cut.where("size(hits.spans) > 0").count() == 0 and cut.count() == len(rows)


def test_mix_meets_its_targets(spark):
    rows = [(k, " ".join(["w"] * (k % 11)), None, (None, "a", "b", "c")[k % 4 if k % 3 else 1], 1, "x", 5) for k in range(3000)]
    mix = mix_sources(frame(spark, rows)).toPandas()
    assert mix["taken"].le(2 * mix["size"]).all()
    sources = mix.groupby("source_size").agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert (sources["size"] == sources.index).all() and (sources["target"] <= 2 * sources["size"]).all()
    assert (sources["taken"] - sources["target"]).abs().max() <= 10
    assert abs(sources["target"].sum() - 1.5 * sources["size"].sum()) < 1e-6
    assert take_mix(frame(spark, rows)).count() == mix["copies"].sum()
    assert mix_sources(frame(spark, [])).count() == 0 and mix_sources(frame(spark)).count() == len(documents())


@pytest.mark.parametrize("sizes", [{"a": 100, "b": 100, "c": 100, "d": 100}, {"Z": 10, "a": 1000, "b": 3, "é": 500, None: 40},
                                   {"a": 1, "b": 2000, "c": 0, "d": 7, "e": 90, "f": 300}, {None: 5}])
def test_targets_equal_refilling_step_by_step(spark, sizes):
    """Shares go out by weight; whatever a full source leaves goes round again."""
    names = sorted((n for n in sizes if n is not None)) + [n for n in sizes if n is None]
    weight = {n: (5, 2, 1)[k % 3] for k, n in enumerate(names)}
    left, given = 1.5 * sum(sizes.values()), dict.fromkeys(names, 0.0)
    while left > 1e-9:
        hungry = [n for n in names if given[n] < 2 * sizes[n] - 1e-9]
        total = sum(weight[n] for n in hungry)
        wanted = {n: given[n] + left * weight[n] / total for n in hungry}
        left = sum(max(wanted[n] - 2 * sizes[n], 0) for n in hungry)
        given.update({n: min(wanted[n], 2 * sizes[n]) for n in hungry})
    rows = spark.createDataFrame([(n, part) for n, size in sizes.items() for part in (size // 3, size - size // 3)],
                                 "source string, size bigint")
    got = {r.source: (r.source_size, r.target) for r in source_targets(rows).collect()}
    assert got == {n: (sizes[n], pytest.approx(given[n], abs=1e-6)) for n in names}


def test_token_files_return_what_whole_texts_encode_to(spark):
    path = run_dir(spark, "test_tokens")
    write_tokens(frame(spark), path, default_tokenizer(), words_apart=True)
    tokenizer = Tokenizer.from_file(default_tokenizer())
    start, stream = 0, []
    got = read_tokens(spark, path).orderBy("start").collect()
    texts = {}
    for row in documents():
        texts.setdefault(row[0], row[1])
    assert [r.doc_id for r in got] == sorted((r[0] for r in documents()), key=lambda i: (i is not None, i or 0))
    for row in got:
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [2]
        assert (row.start, row.n_tokens, row.ids) == (start, len(ids), ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
        stream += ids
    assert read_token_range(spark, path, 333, 1444).tolist() == stream[333:1444]
    empty = run_dir(spark, "test_tokens")
    write_tokens(frame(spark, []), empty, default_tokenizer())
    assert read_tokens(spark, empty).count() == 0


@pytest.mark.parametrize("vocabulary", [50, 70_000])
def test_grammar_round_trip(vocabulary):
    rng = np.random.default_rng(1)
    counts = rng.integers(0, 200, 60)
    ids = np.concatenate([np.tile(rng.integers(0, 50, 5), 40)[:n] if k % 2 else np.full(n, 7) for k, n in enumerate(counts)])
    symbols, ends, left, right = compress(ids, np.cumsum(counts), vocabulary)
    grammar = Grammar(vocabulary, left, right)
    assert len(symbols) < len(ids) / 3 and (grammar.expand(symbols) == ids).all()
    assert (np.r_[0, np.cumsum(grammar.lengths(symbols))][ends] == np.cumsum(counts)).all()
    assert (grammar.tokens(symbols, 100, 1234) == ids[100:1234]).all()


def test_archive_round_trip(spark):
    big, small = "<p>" + "é" * 60, "<p>"
    pages = [(3, "http://a.test", big), (1, None, big), (2, "http://b.test/\r\nX: y", small), (5, "u", small), (6, "u", None), (None, "u", big)]
    path = run_dir(spark, "test_archive")
    write_archive(spark.createDataFrame(pages, "page_id bigint, url string, html string"), path)
    got = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in read_catalog(spark, path).collect()}
    assert got == {1: (123, "response", None), 3: (123, "revisit", 1), None: (123, "revisit", 1),
                   2: (3, "response", None), 5: (3, "response", None), 6: (0, "response", None)}
    for row in read_records(spark, path).collect():
        head, _, rest = bytes(row.record).partition(b"\r\n\r\n")
        length = int(re.search(rb"Content-Length: (\d+)", head)[1])
        assert rest[length:] == b"\r\n\r\n" and rest[:length] in (b"", bytes(row.payload))


def test_catalog_reads_whole_records(spark):
    """A header is given a wrong length for the test, so its record cannot be read back."""
    path, damaged = run_dir(spark, "test_archive"), run_dir(spark, "test_archive")
    write_archive(spark.createDataFrame([(1, "u", "<p>one")], "page_id bigint, url string, html string"), path)
    spark.read.parquet(f"{path}/payloads").write.parquet(f"{damaged}/payloads")
    header = F.encode(F.replace(F.decode("header", "UTF-8"), F.lit("Length: 6"), F.lit("Length: 5")), "UTF-8")
    spark.read.parquet(f"{path}/headers").withColumn("header", header).write.parquet(f"{damaged}/headers")
    assert read_catalog(spark, path).count() == 1
    with pytest.raises(Exception, match="damaged record"):
        read_catalog(spark, damaged).collect()


def test_regular_long_words_get_their_own_ids(spark):
    """A polynomial hash takes these two words for equal."""
    ones = [bin(k).count("1") % 2 for k in range(1024)]
    texts = ["".join("ab"[one ^ k] for one in ones) for k in range(2)]
    path = run_dir(spark, "test_tokens")
    write_tokens(frame(spark, [(k, t, "aa", "s", 1, "x", 5) for k, t in enumerate(texts)]), path, default_tokenizer(), words_apart=True)
    tokenizer = Tokenizer.from_file(default_tokenizer())
    assert {r.doc_id: r.ids for r in read_tokens(spark, path).collect()} == {
        k: tokenizer.encode(t, add_special_tokens=False).ids + [2] for k, t in enumerate(texts)}


def made_up_words(count, seed):
    rng = random.Random(seed)
    return ["".join(rng.choice("abdeklmnorstuÄÉßéñ") for _ in range(9)) + rng.choice(["", ".", ",", "'s", "7"])
            for _ in range(count)]


def test_words_that_come_again_are_encoded_once(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 1000)
    common = made_up_words(100, 0)
    texts = [" ".join(common * 10 + made_up_words(150, k + 1)) for k in range(20)] + [" ".join(made_up_words(3000, 99))]
    with open(default_tokenizer(), encoding="utf-8") as file:
        encoder = tokens.Encoder(file.read(), words_apart=True)
    encoded = []
    encode = encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda text, start, end: encoded.append(len(start)) or encode(text, start, end))
    for text in [*texts, *texts[:3]]:
        ids = np.concatenate([ids for ids, _ in encoder.slices(pa.array([text]))])
        assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert sum(encoded[:20]) == 100 + 20 * 150


def test_cutting_words_takes_little_memory():
    texts = pa.array([" ".join(made_up_words(200, k)) for k in range(20)] * 200)
    splitter = Splitter(WHITESPACE)
    tracemalloc.start()
    count = sum(len(words.hash) for words in splitter.slices(texts))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert count == 200 * 20 * 200
    assert peak < 32 << 20
