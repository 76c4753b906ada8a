"""A toxicity classifier on character n-grams scaled by naive Bayes log-count ratios."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mention_signals.llm.sampling import agreed_labels, smallest_hash_rows
from mention_signals.llm.words import REMEMBERED_WORDS

SHORTEST, LONGEST = 3, 6
#: Characters whose n-grams are held at once; only texts without white space have longer words.
PART = 50_000


def word_parts(word: bytes) -> Iterator[str]:
    """A word with a space at each end, in parts that overlap enough to lose no n-gram."""
    text = f" {word.decode()} "
    for at in range(0, len(text), PART):
        yield text[at:at + PART + LONGEST - 1]


def grams(part: str) -> list[bytes]:
    """The character n-grams of a part of a word."""
    return [part[i:i + n].encode() for n in range(SHORTEST, LONGEST + 1) for i in range(len(part) - n + 1)]


def known_grams(word: bytes, known: dict[bytes, float]) -> set[bytes]:
    """The n-grams of a word that `known` holds."""
    return {g for part in word_parts(word) for g in grams(part) if g in known}


def distinct_words(text: bytes | None) -> set[bytes]:
    return set(text.lower().split()) if text else set()


@dataclass
class Classifier:
    """Weights of n-grams that a text holds or does not hold."""

    weights: dict[bytes, float]
    intercept: float

    def scores(self, texts: list[bytes | None], seen: dict[bytes, tuple[bytes, ...]]) -> np.ndarray:
        """Chances that texts are toxic. `seen` remembers each word's weighted n-grams."""
        out = np.empty(len(texts))
        for i, text in enumerate(texts):
            held: set[bytes] = set()
            for word in distinct_words(text):
                if (own := seen.get(word)) is None:
                    seen[word] = own = tuple(known_grams(word, self.weights))
                if own:
                    held.update(own)
            out[i] = self.intercept + sum(map(self.weights.__getitem__, sorted(held)))
            if len(seen) > REMEMBERED_WORDS:
                seen.clear()
        return 1 / (1 + np.exp(-np.clip(out, -500, 500)))


def _gram_counts(labelled: DataFrame) -> DataFrame:
    """For each n-gram, how many clean and toxic texts hold it."""
    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {0: Counter(), 1: Counter()}
        seen: dict[bytes, list[bytes]] = {}
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
                held: set[bytes] = set()
                for word in distinct_words(text.as_py()):
                    if (own := seen.get(word)) is None:
                        seen[word] = own = list({g for part in word_parts(word) for g in grams(part)})
                    held.update(own)
                counts[label].update(held)
                if len(seen) > REMEMBERED_WORDS // 8:
                    seen.clear()
        for label, held in counts.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(held.keys(), pa.binary()), pa.array(np.full(len(held), label)),
                 pa.array(held.values(), pa.int64())], ["gram", "label", "n"])

    count = lambda label: F.sum(F.when(F.col("label") == label, F.col("n")).otherwise(0))
    return labelled.select("text", "label").mapInArrow(
        per_task, "gram binary, label long, n long").groupBy("gram").agg(
        count(0).alias("clean"), count(1).alias("toxic"))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", per_class: int = 4000, n_grams: int = 4000) -> Classifier:
    """Fit the classifier on at most `per_class` labelled texts of either class.

    Features are the n-grams whose log-count ratio between the classes stands out most from
    chance, each worth its ratio where a text holds it. Ids with both labels, or with labels
    other than 0 and 1, are not used. With only one class, every text gets that class's score.
    """
    sure = agreed_labels(docs, labels, id_col, label_col)
    totals = dict(sure.groupBy("label").count().collect())
    if len(totals) < 2:
        return Classifier({}, 10.0 if 1 in totals else -10.0)
    chosen = smallest_hash_rows(sure, "_id", "label", per_class).checkpoint()
    labelled = (
        docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("binary").alias("text"))
        .join(F.broadcast(chosen), "_id").select("text", "label").checkpoint()
    )
    sizes = dict(labelled.groupBy("label").count().collect())
    ratio = F.log((F.col("toxic") + 0.5) / (sizes[1] + 1)) - F.log((F.col("clean") + 0.5) / (sizes[0] + 1))
    noise = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    best = _gram_counts(labelled).withColumns({"ratio": ratio, "size": F.abs(ratio / noise)}).orderBy(
        F.desc("size"), "gram").limit(n_grams).select("gram", "ratio").collect()
    ratios = {row.gram: row.ratio for row in best}
    numbers = {gram: i for i, gram in enumerate(ratios)}

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = [sorted({numbers[g] for w in distinct_words(t.as_py()) for g in known_grams(w, numbers)})
                        for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(features, pa.list_(pa.int32())), batch.column(1)], ["features", "label"])

    rows = labelled.mapInArrow(held, "features array<int>, label int").collect()
    lengths = np.array([len(r.features) for r in rows])
    weights, intercept = _fit(
        np.array([f for r in rows for f in r.features], np.int64), np.repeat(np.arange(len(rows)), lengths),
        np.array([r.label for r in rows], float), np.array(list(ratios.values())))
    # The sample may hold the classes in other shares than the labels do.
    shift = np.log(totals[1] / totals[0]) - np.log(sizes[1] / sizes[0])
    return Classifier({g: float(w) for g, w in zip(ratios, weights * list(ratios.values())) if w},
                      float(intercept + shift))


def _fit(features: np.ndarray, rows: np.ndarray, labels: np.ndarray, scale: np.ndarray,
         penalty: float = 1e-3, steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression on scaled yes-or-no features, by gradient steps with momentum."""
    weights, intercept = np.zeros(len(scale)), 0.0
    pace = np.zeros(len(scale) + 1)
    size = 4 / max(1.0, float(np.bincount(rows, scale[features] ** 2).mean()) + 1)
    for _ in range(steps):
        margin = intercept + np.bincount(rows, (weights * scale)[features], len(labels))
        error = (1 / (1 + np.exp(-np.clip(margin, -500, 500))) - labels) / len(labels)
        slope = np.append(np.bincount(features, error[rows], len(scale)) * scale + penalty * weights / 10, error.sum())
        pace = 0.9 * pace - size * slope
        weights, intercept = weights + pace[:-1], intercept + pace[-1]
    return weights, intercept


def score_toxicity(docs: DataFrame, classifier: Classifier, id_col: str = "doc_id",
                   text_col: str = "text", threshold: float = 0.7) -> DataFrame:
    """All columns of `docs` with `score` (0 to 1) and `predicted` (1 from `threshold` on).

    Null and empty texts hold no n-grams and get the score of that. Columns named `score` or
    `predicted` are replaced.
    """
    kept = [c for c in docs.columns if c not in ("score", "predicted")]
    kinds = ", ".join(f"`{name}` {kind}" for name, kind in docs.select(*kept).dtypes)

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[bytes, tuple[bytes, ...]] = {}
        for batch in batches:
            scores = classifier.scores(batch.column(text_col).cast(pa.binary()).to_pylist(), seen)
            yield batch.append_column("score", pa.array(scores)).append_column(
                "predicted", pa.array((scores >= threshold).astype(np.int32)))

    return docs.select(*kept).mapInArrow(per_batch, f"{kinds}, score double, predicted int")
