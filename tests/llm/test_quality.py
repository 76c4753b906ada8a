"""The quality classifier: slopes against small steps, held-out accuracy, and odd texts."""

from __future__ import annotations

import os

import numpy as np
import pytest

from mention_signals.llm import jobs, quality

TEXTS = [b"A first text. " * 45 + b"Quite another matter! " * 30, None, b"", b"ab", "Été à la mer".encode(), b"x" * 40_000]


def test_passages_cover_each_text_on_its_own():
    features, passages = quality.passage_features(TEXTS)
    assert passages.tolist() == [3, 1, 1, 1, 1, quality.MOST_PASSAGES] and len(features) == passages.sum()
    alone = np.concatenate([quality.passage_features([text])[0] for text in TEXTS])
    assert np.array_equal(features, alone)
    assert not features[3:6].any() and np.allclose(np.linalg.norm(features[6:], axis=1), 1)


def test_slopes_equal_the_change_over_small_steps():
    features, passages = quality.passage_features(TEXTS)
    labels = np.array([1, 0, 1, 0, 1, 0.0])
    reader = quality.Reader(*(w.astype(np.float64) for w in quality.Reader.untrained(3, 2).weights()))

    def loss():
        chance = 1 / (1 + np.exp(-reader.read(features, passages)[0]))
        return -np.mean(labels * np.log(chance) + (1 - labels) * np.log(1 - chance))

    for weights, slopes in zip(reader.weights(), reader.slopes(features, passages, labels)):
        at = tuple(np.array(np.unravel_index(np.abs(slopes).argmax(), slopes.shape)))
        weights[at] += 1e-5
        high = loss()
        weights[at] -= 2e-5
        assert (high - loss()) / 2e-5 == pytest.approx(slopes[at], rel=1e-4, abs=1e-8)
        weights[at] += 1e-5


def test_quality_of_held_out_documents(spark, sf_mid):
    labels = spark.read.parquet(os.path.join(sf_mid, "labels.parquet")).select("doc_id", "quality")
    rows = jobs.document_quality(spark, sf_mid).where("held_out").join(labels, "doc_id").collect()
    good, bad = ([r.score for r in rows if r.quality == mark] for mark in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.95
    assert np.mean([g >= 0.5 for g in good]) > 0.95


def test_odd_texts_and_labels_of_one_class(spark):
    rows = [(1, "good", "x"), (2, None, "x"), (3, "", None), (None, "bad", None), (1, "good", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    marks = lambda *pairs: spark.createDataFrame(pairs, "doc_id long, quality int")
    scored = lambda labels: quality.score_quality(docs, quality.train(docs, labels)).collect()
    assert [r.predicted for r in scored(marks((1, 0), (2, 0), (3, None), (None, 1)))] == [0] * 5
    assert [r.predicted for r in scored(marks((9, 0), (1, 1), (2, 0), (2, 1)))] == [1] * 5
    both = scored(marks((1, 1), (2, 0), (3, 0)))
    assert len(both) == 5 and all(0 <= r.score <= 1 for r in both)
    empty = docs.limit(0)
    assert quality.score_quality(empty, quality.train(empty, marks())).collect() == []
