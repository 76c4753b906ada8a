"""Search recall, model likelihoods by brute force, and accuracy on held-out rows."""

from __future__ import annotations

import math
import os
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from mention_signals.llm import hidden_markov, jobs, language_id, nearest, toxicity


def exact_nearest(vectors: dict[int, np.ndarray], query: int, k: int) -> list[int]:
    scores = {i: float(vectors[query] @ v) for i, v in vectors.items() if i != query}
    return sorted(scores, key=lambda i: (-scores[i], i))[:k]


def test_nearest_embeddings_find_nine_in_ten(spark, sf_small):
    rows = spark.read.parquet(os.path.join(sf_small, "embeddings.parquet")).collect()
    vectors = {r.vec_id: np.array(r.embedding, float) for r in rows}
    found = jobs.nearest_embeddings(spark, sf_small).toPandas()
    queries = [i for i in vectors if i % 20 == 0]
    hits = sum(len(set(exact_nearest(vectors, q, 20)) & set(found[found.query_id == q].vec_id)) for q in queries)
    assert hits / (20 * len(queries)) >= 0.9
    for q, own in found.groupby("query_id"):
        own = own.sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 21))
        assert np.allclose(own.score, [vectors[q] @ vectors[v] for v in own.vec_id], atol=1e-12)
        assert (np.diff(own.score) <= 0).all()


@pytest.mark.parametrize("width", [1, 5, 64])
def test_small_tables_give_every_vector(spark, width):
    random = np.random.default_rng(width)
    vectors = {i: random.normal(size=width) for i in range(10)}
    table = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "vec_id long, embedding array<double>")
    rows = nearest.nearest_neighbours(table, table.where("vec_id in (0, 7)"), tables=2, probes=1).orderBy("rank").collect()
    for query in (0, 7):
        assert [r.vec_id for r in rows if r.query_id == query] == exact_nearest(vectors, query, 9)


def test_operators_take_empty_tables(spark):
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert nearest.nearest_neighbours(vectors, vectors).count() == 0
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    some = spark.createDataFrame([(1, "some words", "en")], docs.schema)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for asked, training in ((docs, docs), (docs, some), (some, docs)):
        n = asked.count()
        assert language_id.identify_language(asked, language_id.train(training)).count() == n
        assert hidden_markov.score_documents(asked, training, states=2, known_words=2, own_symbols=1).count() == n
        assert toxicity.score_toxicity(asked, toxicity.train(training, labels)).count() == n


def test_odd_vectors_and_copies(spark):
    nan = float("nan")
    rows = [(0, [1.0, 0.0, 0.0]), (1, [0.0, 0.0, 0.0]), (2, None), (3, [nan, 1.0, 0.0]), (4, [None, 1.0, 0.0]),
            (5, []), (None, [1.0, 0.0, 0.0]), (6, [float("inf"), 0.0, 0.0])]
    rows += [(i, [1.0, 0.0, 0.0]) for i in range(10, 40)] + [(10, [1.0, 0.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("score", F.lit("x"))
    found = nearest.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=4, block_rows=3)
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in found.collect()}
    assert got == {(0, 1): (10, 1.0), (0, 2): (11, 1.0), (0, 3): (12, 1.0), (0, 4): (13, 1.0),
                   (20, 1): (0, 1.0), (20, 2): (10, 1.0), (20, 3): (11, 1.0), (20, 4): (12, 1.0)}


def test_forward_recursion_sums_over_all_state_paths():
    random = np.random.default_rng(1)
    share = lambda *shape: (x := random.uniform(0.1, 1, shape)) / x.sum(-1, keepdims=True)
    states = hidden_markov.States(share(3), share(3, 3), share(3, 5).T)
    texts = [[0, 4, 2, 1], [3], [2, 2]]
    got = hidden_markov.log_likelihoods(states, np.concatenate(texts), np.array([len(t) for t in texts]))
    for text, value in zip(texts, got):
        total = 0.0
        for path in np.ndindex(*[3] * len(text)):
            chance = states.first[path[0]] * states.emit[text[0], path[0]]
            for a, b, symbol in zip(path, path[1:], text[1:]):
                chance *= states.follow[a, b] * states.emit[symbol, b]
            total += chance
        assert value == pytest.approx(math.log10(total))


def test_word_chances_sum_to_one_at_most(spark):
    # One-word texts of every known word: their chances, with those of longer texts, stay below one.
    words = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(words[i % 7:i % 7 + i % 5 + 1])) for i in range(200)]
    training = spark.createDataFrame(rows, "doc_id long, text string")
    asked = spark.createDataFrame([(i, w) for i, w in enumerate(["", *words])], "doc_id long, text string")
    scores = hidden_markov.score_documents(asked, training, states=2, known_words=8, own_symbols=4).collect()
    assert sum(10 ** r.score for r in scores) <= 1 + 1e-9


def test_base_scores_by_hand(spark):
    training = spark.createDataFrame([(1, "A b a"), (2, None)], "doc_id long, text string")
    asked = spark.createDataFrame([(7, "a B c"), (8, None), (None, "b"), (7, "a B c")], "doc_id long, text string")
    rows = hidden_markov.score_documents(asked, training, states=2, known_words=2, own_symbols=1).collect()
    log = lambda c: math.log10((c + 0.1) / (5 + 0.1 * 4))  # a twice, b once, two ends
    got = sorted((r.doc_id or 0, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 9)) for r in rows)
    whole = (7, 4, 3, 5, round(log(2) + log(1) + log(0) + log(2), 9))
    assert got == [(0, 2, 2, 5, round(log(1) + log(2), 9)), whole, whole, (8, 1, 1, 5, round(log(2), 9))]


def test_hidden_states_beat_word_counts_on_held_out_texts(spark, sf_mid):
    totals = jobs.document_likelihoods(spark, sf_mid).where("held_out").agg(
        F.sum("score"), F.sum("base_score")).first()
    assert totals[0] > totals[1]


def test_languages_of_held_out_documents(spark, sf_mid):
    truth = spark.read.parquet(os.path.join(sf_mid, "documents.parquet")).select("doc_id", "lang")
    found = jobs.document_languages(spark, sf_mid).where("held_out").join(truth, "doc_id").where("lang is not null")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_texts_without_letters_and_mixed_texts(spark):
    english, french = "the cat and the dog were here with them", "le chat et le chien sont avec nous ici"
    rows = [(i, (english, french)[i % 2], ("en", "fr")[i % 2]) for i in range(40)]
    field = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [(1, None), (2, ""), (3, "12 ²³ !!"), (4, english), (5, f"{english} {french}"), (6, french * 2000),
             (7, "❤️ 10/10"), (8, "\u0301")]
    got = {r.doc_id: r for r in language_id.identify_language(
        spark.createDataFrame(asked, "doc_id long, text string"), field).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3, 4, 6, 7, 8)] == ["und", "und", "und", "en", "fr", "und", "und"]
    assert got[1].score == 0
    assert min(got[5].lang_shares.values()) > 0.3
    unlabelled = language_id.train(spark.createDataFrame([(1, "x", None)], "doc_id long, text string, lang string"))
    assert language_id.identify_language(spark.createDataFrame(asked, "doc_id long, text string"), unlabelled).where(
        "lang_pred = 'und'").count() == len(asked)


def test_corpus_keeps_texts_in_its_languages_only(spark, sf_mid):
    docs = spark.read.parquet(os.path.join(sf_mid, "documents.parquet")).select("doc_id", "text", "lang")
    written = docs.where(F.col("text").rlike(r"\p{L}"))
    (one, two) = [written.where((F.col("lang") == x) & (F.length("text") > 300)).first().text[:300] for x in ("en", "de")]
    # Made-up texts: other languages and gibberish, then a mixed one and a very short one.
    foreign = ["Kot siedzi na dachu i patrzy na ulicę, a pies śpi w ogrodzie pod starym drzewem",
               "Привет мир, как дела сегодня", "A macska a tetőn ül és az utcát nézi, a kutya pedig alszik",
               "De kat zit op het dak en kijkt naar de straat terwijl de hond slaapt",
               "xqzv bnrtk wplk zzgh qwrt plmk", "猫坐在屋顶上看着街道"]
    added = [(-i, text, None) for i, text in enumerate([*foreign, f"{one} {two}", one.split()[0]], 1)]
    kept = corpus_pipeline.keep_known_languages(
        spark, docs.unionByName(spark.createDataFrame(added, docs.schema)), sf_mid)
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert {i for i in ids if i < 0} == {-7, -8}
    assert {r.doc_id for r in written.select("doc_id").collect()} <= ids


def test_label_chances_equal_summing_over_all_labellings():
    random = np.random.default_rng(2)
    emit, follow = random.uniform(0.1, 1, (4, 1, 3)), random.uniform(0.1, 1, (3, 3))
    share, pairs = language_id.posteriors(emit, np.ones((4, 1), bool), follow)
    want, want_pairs, total = np.zeros((4, 3)), np.zeros((3, 3)), 0.0
    for path in np.ndindex(3, 3, 3, 3):
        weight = np.prod([emit[t, 0, s] for t, s in enumerate(path)]) * np.prod([follow[a, b] for a, b in zip(path, path[1:])])
        total += weight
        for t, s in enumerate(path):
            want[t, s] += weight
        for a, b in zip(path, path[1:]):
            want_pairs[a, b] += weight
    assert np.allclose(share[:, 0], want / total)
    assert np.allclose(pairs, want_pairs / total)


def test_toxicity_of_held_out_documents(spark, sf_mid):
    labels = spark.read.parquet(os.path.join(sf_mid, "labels.parquet")).select("doc_id", "toxic")
    rows = jobs.document_toxicity(spark, sf_mid).where("held_out").join(labels, "doc_id").collect()
    toxic = [r.score for r in rows if r.toxic == 1]
    clean = [r.score for r in rows if r.toxic == 0]
    assert np.mean([t > c for t in toxic for c in clean]) > 0.85
    assert np.mean([c < 0.7 for c in clean]) > 0.97


def test_toxicity_labels_of_one_class_and_odd_texts(spark):
    docs = spark.createDataFrame([(1, "good"), (2, None), (3, ""), (None, "bad")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, 0), (3, None), (None, 1)], "doc_id long, toxic int")
    rows = toxicity.score_toxicity(docs, toxicity.train(docs, labels)).collect()
    assert len(rows) == 4 and all(r.predicted == 0 and 0 <= r.score < 0.5 for r in rows)


def test_toxicity_scores_equal_adding_every_held_gram(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "PART", 7)
    texts = ["you awful awful fool", "a kind word", "AWFULLY long" * 9, "", "fool", "ünkïnd fool"]
    model = toxicity.Classifier({g.encode(): 0.1 * i - 0.3 for i, g in enumerate(
        [" fool ", "awful", "ful", "kind", " a ", "ünk", "longaw", "ly ", "nga"])}, -0.2)
    for text, score in zip(texts, model.scores([t.encode() for t in texts], {})):
        padded = [f" {w} " for w in text.encode().lower().decode().split()]
        held = [w for g, w in model.weights.items() if any(g.decode() in word for word in padded)]
        assert score == pytest.approx(1 / (1 + math.exp(0.2 - sum(held))))


def test_a_long_text_without_white_space_stays_small_in_memory(monkeypatch):
    monkeypatch.setattr(toxicity, "PART", 5_000)
    model = toxicity.Classifier({b"abc": 1.0, b"xyz ": 1.0}, 0.0)
    text = b"abcdefghij" * 20_000 + b"xyz"
    tracemalloc.start()
    (score,) = model.scores([text], {})
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert score == pytest.approx(1 / (1 + math.exp(-2)))
    assert peak < 20 * len(text)
