"""Repeated passages, conversation repair and whitening against plain versions."""

import hashlib
import heapq
import random
from collections import Counter

import numpy as np
import pytest

from promolens.llm.conversation_repair import Search, cheapest_edits, marked_turns, repair_report, repaired_turns
from promolens.llm.eigenvalues import PLACES, characteristic_polynomial, largest_roots
from promolens.llm.repeated_text import remove_repeats
from promolens.llm.run_index import RunIndex
from promolens.llm.storage import marked
from promolens.llm.whitening import whiten


def covered(texts, length):
    """Positions (text, byte) that a string with another start covers."""
    count = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    return {(k, i + j) for k, t in enumerate(texts) for i in range(len(t) - length + 1)
            if count[t[i:i + length]] > 1 for j in range(length)}


def test_run_index_finds_every_repeated_string():
    rng = random.Random(1)
    for _ in range(300):
        letters = rng.choice(["a", "ab", "abc"])
        texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 40))).encode() for _ in range(5)]
        texts += texts[:rng.randint(0, 1)]
        length = rng.randint(2, 9)
        found = {(int(k), i) for k, a, b in zip(*RunIndex(texts).repeats(length)) for i in range(a, b)}
        assert found == covered(texts, length)


@pytest.mark.parametrize("crowd", [2000, 1])
def test_repeats_equal_counting_every_string(spark, crowd):
    """With a crowd of 1 every anchor is counted by digest instead of indexed."""
    rng = random.Random(5)
    prose = lambda n: " ".join(rng.choice(["été", "ba", "cedo", "fi", "gul"]) for _ in range(n))
    shared = prose(120)                # made-up passages that several texts hold
    texts = [prose(90), prose(50) + shared[:250] + prose(40), shared, shared[40:] + prose(30), prose(20) + shared[:199],
             "a" * 900, None, "", prose(2000), "x" * 199, "x" * 199]
    texts += [texts[0], texts[0] + "!"]
    rows = [(k, t, "clash") for k, t in enumerate(texts)] + [(None, texts[2], "clash"), (1, texts[0], "clash"), (3, texts[3], "")]
    data = [(t or "").encode() for _, t, _ in rows]
    gone = covered(data, 200)
    want = []
    for k, (name, _, _) in enumerate(rows):
        kept = bytes(b for i, b in enumerate(data[k]) if (k, i) not in gone)
        starts = sum((k, i) in gone and (k, i - 1) not in gone for i in range(len(data[k])))
        want.append((name, len(data[k]), len(data[k]) - len(kept), starts, kept))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, kept string")
    got = [(*r[:4], bytes(r[4])) for r in remove_repeats(docs, crowd=crowd).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert remove_repeats(docs.limit(0)).count() == 0


def cheapest(initials, faults):
    """Cost and edits by Dijkstra's algorithm over whole edit strings."""
    heap, seen = [(0, "", 0, 0)], set()
    while True:
        cost, edits, i, state = heapq.heappop(heap)
        if (i, state) in seen:
            continue
        seen.add((i, state))
        if i == len(initials) and state in (0, 3):
            return cost, edits
        after = 3 if state == 2 else 2
        heapq.heappush(heap, (cost + 3, edits + "I", i, after))
        if i < len(initials):
            heapq.heappush(heap, (cost + 4, edits + "D", i + 1, state))
            if faults[i] != "d":
                cut = 3 * (faults[i] == "c")
                if initials[i] == ("a" if state == 2 else "u"):
                    heapq.heappush(heap, (cost + cut, edits + "K", i + 1, after))
                if state == 0 and initials[i] == "s":
                    heapq.heappush(heap, (cost + cut, edits + "K", i + 1, 1))
                heapq.heappush(heap, (cost + 3 + cut, edits + "R", i + 1, after))


@pytest.mark.parametrize("block", [3, 64])
def test_search_finds_the_first_of_the_cheapest_edits(monkeypatch, block):
    monkeypatch.setattr("promolens.llm.conversation_repair.BLOCK", block)
    rng = random.Random(2)
    for _ in range(500):
        size = rng.randint(0, 20)
        initials = "".join(rng.choice("suuuaaa-") for _ in range(size))
        faults = "".join(rng.choice("dc-----") for _ in range(size))
        assert Search(initials.encode(), faults.encode()).run() == cheapest(initials, faults)[1]


# Made-up chat turns with faults.
TURNS = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 1, "user", "Hi."), (1, 4, "assistant", "Hello"),
         (2, None, "user", None), (2, 0, None, "Who?"), (None, 0, "assistant", "Me!"), (3, 7, "user", "A."), (3, 8, "assistant", "B.")]


def test_repair_report_and_turns(spark):
    turns = spark.createDataFrame([(*t, 1) for t in TURNS], "conv_id bigint, turn int, role string, text string, cost int")
    report = {r.conv_id: r for r in repair_report(turns).collect()}
    faults = {name: tuple(r)[1:8] for name, r in report.items()}
    assert faults == {1: (2, 0, 1, 1, 1, 7, "KKDK"), 2: (0, 1, 0, 0, 1, 8, "DD"), 3: (0, 0, 0, 0, 0, 0, "KK"),
                      None: (0, 0, 0, 0, 0, 3, "IK")}
    marked = marked_turns(turns)
    lines = {}
    for r in repaired_turns(marked, cheapest_edits(marked)).orderBy("conv_id", "turn").collect():
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert lines[1] == ["system:Be brief.", "user:Hi.", "assistant:Hello"]
    assert lines[None] == ["user:", "assistant:Me!"]
    for name, said in lines.items():
        assert report[name].repaired_sha256 == hashlib.sha256("\n".join(said).encode()).hexdigest()
    assert repair_report(turns.limit(0)).count() == 0


def test_exact_eigenvalues_with_a_repeated_root(spark):
    matrix = np.array([[2, 1, 0, 0], [1, 2, 0, 0], [0, 0, 3, 0], [0, 0, 0, 0]], dtype=object)
    polynomial = characteristic_polynomial(spark, matrix)
    assert polynomial == [0, -9, 15, -7, 1]
    assert [r / 2 ** PLACES for r in largest_roots(polynomial, 9)] == pytest.approx([3, 3, 1])


def test_whitening_equals_a_dense_solution(spark):
    rng = np.random.default_rng(4)
    data = rng.standard_normal((80, 5)) * [3, 2, 1, 0.5, 0]
    rows = [(k, [float(v) for v in row], "clash") for k, row in enumerate(data)]
    rows += [(100, rows[0][1], ""), (100, rows[0][1], ""), (101, None, ""), (102, [1.0] * 4 + [None], ""),
             (103, [float("nan")] * 5, ""), (104, [float("inf")] * 5, ""), (105, [], ""), (106, [1.0], "")]
    got = whiten(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, whitened string")).collect()
    whole = np.floor(64 * data.astype(np.float32).astype(float))
    mean, (values, axes) = whole.mean(0), np.linalg.eigh(np.cov(whole.T, bias=True))
    want = ((whole - mean) @ axes / np.sqrt(np.maximum(values, 1e-9)))[:, ::-1][:, :4]
    assert sorted({r.vec_id for r in got}) == [*range(80), 100] and len(got) == 82 * 4
    for r in got:
        index = 0 if r.vec_id == 100 else r.vec_id
        assert abs(r.whitened) == pytest.approx(abs(want[index, r.component - 1]), abs=1e-9)
        assert r.n == 80 and r.deviation == round(((80 * whole[index] - whole.sum(0)) ** 2).sum())
        assert r.explained == pytest.approx(values[-r.component] / values.sum()) and r.identity_error < 1e-9


def test_whitening_without_variance_or_rows(spark):
    schema = "vec_id bigint, embedding array<float>"
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
    assert whiten(spark.createDataFrame([], schema)).count() == 0


def test_marks_tell_wanted_rows_from_most_others(spark):
    rows = spark.createDataFrame([(k if k else None, k % 3) for k in range(3000)], "doc_id bigint, twin bigint")
    wanted = rows.where("doc_id is null or doc_id % 100 = 7")
    found = rows.where(marked(wanted, "doc_id", "twin"))
    assert wanted.exceptAll(found).count() == 0
    assert found.count() < 40
    assert rows.where(marked(rows.limit(0), "doc_id", "twin")).count() == 0
