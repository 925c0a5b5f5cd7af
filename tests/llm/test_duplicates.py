"""Exact and near duplicates against brute force."""

import hashlib
import re

import pytest

from promolens.llm import near_duplicates as near_duplicates_module
from promolens.llm.exact_duplicates import exact_duplicates
from promolens.llm.near_duplicates import keep_one_of_each, near_duplicates
from tests.llm.corpus import documents, frame


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + n]) for i in range(max(len(words) - n, 0) + 1)} if words else set()


def chained(count):
    """Texts that each share all but one word with the next, so that one bucket holds several components."""
    words = [f"w{k}" for k in range(60 + count)]
    return [(1000 + k, " ".join(words[k:k + 60]), "aa", "s", 1, "x", 5) for k in range(count)]


@pytest.mark.parametrize("n,percent,block", [(3, 85, 1000), (3, 97, 3), (5, 80, 3)])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, n, percent, block):
    """Small blocks cut the buckets into many pieces; one document has three texts."""
    monkeypatch.setattr(near_duplicates_module, "BLOCK", block)
    table = documents() + chained(12)[::2]
    table += [(70, *table[12][1:]), (70, *table[14][1:]), (70, "apart from all others", "aa", "s", 1, "x", 5), (70, None, "aa", "s", 1, "x", 5)]
    rows = [(r[0], shingles(r[1], n)) for r in table]
    component = {i: i for i, _ in rows if i is not None}
    changed = True
    while changed:
        changed = False
        for i, a in rows:
            for j, b in rows:
                if None not in (i, j) and a and b and 100 * len(a & b) >= percent * len(a | b):
                    low = min(component[i], component[j])
                    changed |= component[i] != low or component[j] != low
                    component[i] = component[j] = low
    want = sorted(((i, len(s), component.get(i), i is None or i == component[i]) for i, s in rows), key=str)
    got = sorted((tuple(r) for r in near_duplicates(frame(spark, table), n, percent).collect()), key=str)
    assert got == want


def test_one_document_of_each_group_stays(spark):
    docs = frame(spark)
    kept = keep_one_of_each(docs, 3, 85)
    assert kept.columns == docs.columns
    groups = {r.component_id for r in near_duplicates(docs, 3, 85).collect()} - {None}
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(groups)
    assert keep_one_of_each(frame(spark, [])).count() == 0
    several = [(1, "one text", *[None] * 5), (1, "one text", *[None] * 5), (1, "another", *[None] * 5), (2, "ONE text", *[None] * 5)]
    assert sorted(r.text for r in keep_one_of_each(frame(spark, several)).collect()) == ["another", "one text"]


@pytest.mark.parametrize("capacity,bits", [(50_000, 64), (3, 64), (3, 2)])
def test_exact_duplicates_equal_grouping_by_text(spark, capacity, bits):
    """With two key bits nearly every text collides with others and is chained."""
    groups = {}
    for row in documents():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", row[1] or ""), []).append((-len(row[1] or ""), row[0] is None, row[0] or 0))
    want = []
    for text, found in groups.items():
        first = min(found)
        for row in found:
            name = lambda r: None if r[1] else r[2]
            want.append((name(row), name(first), len(found), row == first, hashlib.sha256(text.encode()).hexdigest()))
    got = [tuple(r) for r in exact_duplicates(frame(spark), capacity, bits).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_no_documents(spark):
    assert exact_duplicates(frame(spark, [])).count() == 0
    assert near_duplicates(frame(spark, [])).count() == 0


def test_regular_long_words_stay_apart(spark):
    """Sums of powers agree for these two words, so a polynomial hash takes them for equal."""
    ones = [bin(k).count("1") % 2 for k in range(1024)]
    rows = [(k, "".join("ab"[one ^ k] for one in ones), "aa", "s", 1, "x", 5) for k in range(2)]
    assert {r.component_id for r in near_duplicates(frame(spark, rows)).collect()} == {0, 1}
