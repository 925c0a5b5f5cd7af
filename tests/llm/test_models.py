"""Trained models by held-out accuracy, and preference pairs worked out by hand."""

from collections import Counter

import numpy as np

from promolens.llm.language import Network, in_known_language, train_network, with_language
from promolens.llm.preferences import preference_examples, preference_turns
from promolens.llm.quality import train_quality, with_quality
from promolens.llm.relevance import document_relevance, relevance
from promolens.llm.storage import saved
from tests.llm.corpus import frame

WORDS = {"xx": ["alba", "sole", "vento", "mare"], "yy": ["krst", "wzgl", "brzk", "pchl"]}   # made-up languages


def texts(seed, n):
    rng = np.random.default_rng(seed)
    return [(k, " ".join(rng.choice(WORDS[lang], 12)), lang, "s", 1, "x", 5)
            for k, lang in enumerate(rng.choice(list(WORDS), n))]


def test_gradients_match_differences():
    network, rng = Network(["a", "b", "c"]), np.random.default_rng(0)
    network.weights = {k: w.astype(float) for k, w in network.weights.items()}
    spans, labels = rng.integers(97, 100, (5, 4)).astype(np.uint8), np.array([0, 1, 2, 1])
    loss = lambda: -np.log(network.forward(spans)[:, np.arange(4), labels]).mean()
    gradients = network.gradients(spans, labels)
    for name, at in (("x", (1, 2, 98, 3)), ("u", (0, 1, 2, 3)), ("v", (1, 4, 2)), ("c", (1,))):
        w = network.weights[name]
        w[at] += 1e-2
        high = loss()
        w[at] -= 2e-2
        assert abs((high - loss()) / 2e-2 - gradients[name][at]) < 5e-4


def test_languages(spark):
    network = train_network(frame(spark, texts(1, 200)), steps=60)
    rows = texts(2, 60) + [(97, None, "xx", "s", 1, "x", 5), (98, "12 !", "xx", "s", 1, "x", 5), (99, "", "xx", "s", 1, "x", 5)]
    got = {r.doc_id: r.found for r in with_language(frame(spark, rows), network, "found").collect()}
    assert all(got[r[0]].lang == r[2] for r in rows[:60])
    assert all(tuple(got[k]) == ("und", 0.0) for k in (97, 98, 99))
    assert in_known_language(frame(spark, rows), network).count() == 60
    assert train_network(frame(spark, [])).languages == ["und"]


def test_quality(spark):
    rows, fresh = texts(3, 200), texts(4, 60) + [(97, None, None, None, 1, "x", 5), (98, "", None, None, 1, "x", 5)]
    labels = spark.createDataFrame([(r[0], int(r[2] == "xx")) for r in rows] + [(None, 1), (5000, 1)], "doc_id bigint, quality int")
    model = train_quality(frame(spark, rows), labels)
    got = {r.doc_id: r.good for r in with_quality(frame(spark, fresh), model, "good").collect()}
    assert all((got[r[0]] > 0.5) == (r[2] == "xx") for r in fresh[:60])
    assert got[97] == got[98] and 0 <= got[97] <= 1


def test_relevance(spark):
    docs = saved(frame(spark, texts(5, 100) + [(200, None, None, None, 1, "x", 5)]), "docs")
    scored = relevance(docs, docs.where("lang = 'xx'")).join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert len(scored) == 101
    for row in scored:
        difference = row.target_loss - row.background_loss
        assert difference < 0 if row.lang == "xx" else difference > 0 if row.lang else tuple(row)[1:4] == (0, 0.0, 0.0)


def test_relevance_counts_each_word_and_pair_apart(spark):
    """More different words than 2^18: losses equal those from plain dictionaries of counts."""
    rng = np.random.default_rng(6)
    rows = [(k, " ".join(f"w{w}" for w in [*range(k * 100, k * 100 + 100), *rng.integers(0, 50, 5)])) for k in range(3000)]
    docs = saved(spark.createDataFrame(rows, "doc_id long, text string").repartition(2), "docs")
    got = {r.doc_id: r for r in relevance(docs, docs.where("doc_id % 3 = 0")).collect()}
    models = []
    for some in (rows[::3], rows):
        words, before, pairs = Counter(), Counter(), Counter()
        for _, text in some:
            text = text.split()
            words.update(text)
            before.update([None, *text[:-1]])
            pairs.update(zip([None, *text], text))
        models.append((words, before, pairs, words.total()))
    size = len(models[1][0])
    assert size > 1 << 18 and len(got) == len(rows)
    for k, text in rows[::50]:
        text = text.split()
        for (words, before, pairs, total), loss in zip(models, (got[k].target_loss, got[k].background_loss)):
            wanted = -np.mean([np.log(0.6 * pairs[a, b] / max(before[a], 1) + 0.4 * (words[b] + 0.5) / (total + 0.5 * size))
                               for a, b in zip([None, *text], text)])
            assert abs(loss - wanted) < 1e-9


def test_relevance_counts_every_good_document(spark, tmp_path):
    """Where all documents are good, both models are the same."""
    docs = spark.range(20_100).selectExpr("id as doc_id", "'alba sole' as text")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.selectExpr("doc_id", "1 as quality").write.parquet(f"{tmp_path}/labels.parquet")
    assert document_relevance(spark, str(tmp_path)).where("difference <> 0").count() == 0


def test_preference_pairs(spark):
    """Chat turns made up for the test: pair 1 parts at turn 1, pair 2 never, pair 3 has one side."""
    schema = "conv_id bigint, turn int, role string, text string"
    chosen = spark.createDataFrame([(1, 0, "user", "Hi"), (1, 1, "assistant", "Yes"), (1, 2, "user", "Ok"), (2, 0, "user", None),
                                    (2, 0, "user", None), (3, 0, "user", "x"), (None, 0, "user", "x")], schema)
    rejected = spark.createDataFrame([(1, 0, "user", "Hi"), (1, 1, "assistant", "No"), (1, 2, "user", "Ok"), (2, 0, "user", "")], schema)
    turns = preference_turns(chosen, rejected)
    got = sorted((r.conv_id, r.part, r.turn, r.trained) for r in turns.collect())
    assert got == [(1, "chosen", 1, True), (1, "chosen", 2, False), (1, "prompt", 0, False),
                   (1, "rejected", 1, True), (1, "rejected", 2, False), (2, "prompt", 0, False)]
    first = preference_examples(turns).where("conv_id = 1").first()
    assert first.prompt == "<|user|>\nHi<|end|>\n"
    assert [tuple(t) for t in first.rejected] == [("<|assistant|>\nNo<|end|>\n", True), ("<|user|>\nOk<|end|>\n", False)]
