"""Text quality from document labels, by attention over the passages of a text.

Only whole documents are labelled, yet a few passages may decide what a document is worth. Every
passage is encoded by itself. A learned gate weighs the passages against each other, and the
weighted mean of their encodings gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mention_signals.llm.sampling import agreed_labels, smallest_hash_rows
from mention_signals.sources.sinks import work_dir

#: Bytes of a passage. Texts of more than MOST_PASSAGES such have longer ones instead.
PASSAGE_BYTES, MOST_PASSAGES = 512, 32
#: Counters that three neighbouring bytes are hashed to.
COUNTERS = 512
#: Text encoded together.
BLOCK_BYTES = 4 << 20


def passage_features(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages in turn, and each text's number of passages (one at least).

    A passage is described by how often it holds each run of three bytes, on a log scale and with
    unit length. Together the passages cover the whole text.
    """
    lengths = np.array([len(text or b"") for text in texts], np.int64)
    passages = np.clip(-(-lengths // PASSAGE_BYTES), 1, MOST_PASSAGES)
    data = np.frombuffer(b"".join(text or b"" for text in texts) + b"\0\0", np.uint8).astype(np.int64)
    place = np.arange(len(data) - 2) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    passage = np.repeat(np.cumsum(passages) - passages, lengths) + place * np.repeat(passages, lengths) // np.repeat(lengths, lengths)
    # The runs at a text's end would reach into the next text.
    inner = place < np.repeat(lengths - 2, lengths)
    run = ((data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * 0x9E3779B1 >> 11) % COUNTERS
    counts = np.bincount((passage * COUNTERS + run)[inner], minlength=int(passages.sum()) * COUNTERS)
    features = np.log1p(counts.reshape(-1, COUNTERS).astype(np.float32))
    return features / np.maximum(np.linalg.norm(features, axis=1, keepdims=True), 1e-9), passages


@dataclass
class Reader:
    """Weights of the passage encoder, the attention gate and the final score."""

    encode: np.ndarray  # features to hidden units
    gate_tanh: np.ndarray
    gate_sigmoid: np.ndarray
    gate: np.ndarray
    score: np.ndarray
    shift: np.ndarray  # of the hidden units, then of the score

    @staticmethod
    def untrained(hidden: int = 24, gates: int = 12) -> Reader:
        random = np.random.default_rng(0)
        draw = lambda *shape: random.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
        return Reader(draw(COUNTERS, hidden) * 4, draw(hidden, gates), draw(hidden, gates), draw(gates), draw(hidden),
                      np.zeros(hidden + 1, np.float32))

    def weights(self) -> list[np.ndarray]:
        return [self.encode, self.gate_tanh, self.gate_sigmoid, self.gate, self.score, self.shift]

    def read(self, features: np.ndarray, passages: np.ndarray) -> tuple[np.ndarray, ...]:
        """Log odds of texts, with the values in between that training needs."""
        first = np.cumsum(passages) - passages
        hidden = np.tanh(features @ self.encode + self.shift[:-1])
        a, b = np.tanh(hidden @ self.gate_tanh), 1 / (1 + np.exp(-(hidden @ self.gate_sigmoid)))
        raw = (a * b) @ self.gate
        attention = np.exp(raw - np.repeat(np.maximum.reduceat(raw, first), passages))
        attention /= np.repeat(np.add.reduceat(attention, first), passages)
        whole = np.add.reduceat(attention[:, None] * hidden, first)
        return whole @ self.score + self.shift[-1], whole, attention, hidden, a, b

    def slopes(self, features: np.ndarray, passages: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """How the mean log loss changes with each weight."""
        odds, whole, attention, hidden, a, b = self.read(features, passages)
        first = np.cumsum(passages) - passages
        error = (1 / (1 + np.exp(-odds)) - labels) / len(labels)
        into = np.repeat(error, passages)[:, None] * self.score  # of each passage's share of the whole
        worth = (into * hidden).sum(1)
        raw = attention * (worth - np.repeat(np.add.reduceat(attention * worth, first), passages))
        d_a, d_b = raw[:, None] * self.gate * b * (1 - a * a), raw[:, None] * self.gate * a * b * (1 - b)
        d_hidden = (attention[:, None] * into + d_a @ self.gate_tanh.T + d_b @ self.gate_sigmoid.T) * (1 - hidden ** 2)
        return [features.T @ d_hidden, hidden.T @ d_a, hidden.T @ d_b, (a * b).T @ raw, whole.T @ error,
                np.append(d_hidden.sum(0), error.sum())]


def fit(features: np.ndarray, passages: np.ndarray, labels: np.ndarray, rounds: int = 30, batch: int = 64,
        step: float = 3e-3, penalty: float = 1e-4) -> Reader:
    """Learn from whole-text labels, in small batches with steps scaled per weight (Adam)."""
    reader, random = Reader.untrained(), np.random.default_rng(1)
    mean = [np.zeros_like(w) for w in reader.weights()]
    spread = [np.zeros_like(w) for w in reader.weights()]
    first = np.cumsum(passages) - passages
    done = 0
    for _ in range(rounds):
        order = random.permutation(len(labels))
        for texts in np.split(order, range(batch, len(order), batch)):
            own = passages[texts]
            rows = np.repeat(first[texts] - (np.cumsum(own) - own), own) + np.arange(own.sum())
            done += 1
            for w, slope, m, v in zip(reader.weights(), reader.slopes(features[rows], own, labels[texts]), mean, spread):
                slope = slope + penalty * w
                m += 0.1 * (slope - m)
                v += 0.001 * (slope * slope - v)
                w -= step * (m / (1 - 0.9 ** done)) / (np.sqrt(v / (1 - 0.999 ** done)) + 1e-8)
    return reader


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of (hash, label, text) with the features of their passages instead of the text."""
    for batch in batches:
        for at in range(batch.num_rows):
            features, passages = passage_features([batch.column(2)[at].as_py()])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(at, 1), batch.column(1).slice(at, 1), pa.array(passages),
                 pa.array([features.astype(np.float16).tobytes()])], ["hash", "label", "passages", "features"])


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", per_class: int = 2000) -> Reader:
    """Learn from at most `per_class` labelled texts of either class, chosen by the hash of the id.

    Ids with both labels, or with labels other than 0 and 1, are not used. With only one class, every
    text gets that class's score; without any labels, all texts count as good.
    """
    work_dir(docs.sparkSession)
    sure = agreed_labels(docs, labels, id_col, label_col)
    totals = dict(sure.groupBy("label").count().collect())
    if len(totals) < 2:
        reader = Reader.untrained()
        reader.score[:], reader.shift[-1] = 0, -10 if 0 in totals else 10
        return reader
    chosen = smallest_hash_rows(sure, "_id", "label", per_class)
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("binary").alias("text")).join(
        F.broadcast(chosen), "_id").select(F.xxhash64("_id", "text").alias("hash"), "label", "text")
    rows = sorted(texts.mapInArrow(_encoded, "hash long, label int, passages long, features binary").collect())
    features = np.frombuffer(b"".join(bytes(r.features) for r in rows), np.float16).reshape(-1, COUNTERS)
    marks = np.array([r.label for r in rows], np.float32)
    reader = fit(features.astype(np.float32), np.array([r.passages for r in rows]), marks)
    # The sample may hold the classes in other shares than the labels do.
    reader.shift[-1] += np.log(totals[1] / totals[0]) - np.log(marks.sum() / (len(marks) - marks.sum()))
    return reader


def score_quality(docs: DataFrame, reader: Reader, id_col: str = "doc_id", text_col: str = "text",
                  threshold: float = 0.5) -> DataFrame:
    """`id_col`, `score` (0 to 1, higher for better texts) and `predicted` (1 from `threshold` on).

    Whole texts are read. Null and empty texts have one passage without features. Rows with an id
    that repeats are scored one by one.
    """
    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            ends = np.cumsum([len(text or b"") for text in texts]) // BLOCK_BYTES
            for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(ends)) + 1):
                if len(part):
                    odds = reader.read(*passage_features([texts[i] for i in part]))[0].astype(np.float64)
                    scores = 1 / (1 + np.exp(-odds))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(part)), pa.array(scores),
                         pa.array((scores >= threshold).astype(np.int32))], ["id", "score", "predicted"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary")).mapInArrow(
        per_task, f"id {kind}, score double, predicted int").withColumnRenamed("id", id_col)
