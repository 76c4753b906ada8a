"""A language model with hidden states, trained on word counts and Baum-Welch statistics.

The commonest words are symbols of their own. All others share classes by their last bytes,
and a word's chance within its class follows from its count. The states' tables then stay
small however many words there are, while every word keeps a probability of its own.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mention_signals.llm.words import REMEMBERED_WORDS, WordIndex, ascii_words, sums_by_document
from mention_signals.sources.sinks import new_run_dir

#: Stands for the end of a text; no word is empty.
END = b""
#: Added to every count, seen or not.
EXTRA = 0.1
CLASSES = 1024
CLASS_BYTES = 3
#: Words in a training window. Longer texts are trained on in parts, but scored whole.
WINDOW = 64


@dataclass
class States:
    """Chances of the first state, of the next state, and of each symbol in each state."""

    first: np.ndarray
    follow: np.ndarray
    emit: np.ndarray


@dataclass
class Vocabulary:
    """Counts of the training words that a task can look up; the rest come from a join."""

    words: list[bytes]
    counts: np.ndarray
    own_symbols: int
    class_mass: np.ndarray
    tokens: int
    distinct: int

    @property
    def symbols(self) -> int:
        return self.own_symbols + len(self.class_mass)


def count_words(docs: DataFrame, text_col: str) -> DataFrame:
    """How often each word occurs, with one end per text, counted in tasks before any shuffle."""
    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        emit = lambda: pa.RecordBatch.from_pydict(
            {"word": pa.array(counts.keys(), pa.binary()), "n": pa.array(counts.values(), pa.int64())})
        for batch in batches:
            for text in batch.column(0):
                counts.update(ascii_words(text.as_py()))
                counts[END] += 1
                if len(counts) > REMEMBERED_WORDS:
                    yield emit()
                    counts.clear()
        yield emit()

    return docs.select(F.col(text_col).cast("binary").alias("text")).mapInArrow(
        per_task, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def read_vocabulary(counts: DataFrame, known_words: int, own_symbols: int) -> Vocabulary:
    """The commonest words with their counts, and the mass of each class of other words.

    Words of similar counts are taken together, as many levels as hold `known_words` at most.
    The driver receives those words and the sizes of a few hundred levels.
    """
    level = F.floor(F.log("n") * 20)
    room, lowest = known_words, float("inf")
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        if (room := room - row["count"]) < 0:
            break
        lowest = row.level
    top = sorted(counts.where(level >= lowest).collect(), key=lambda r: (-r.n, r.word))
    own = [row.word for row in top[:own_symbols]]
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    ending = F.crc32(F.expr(f"substring(word, -{CLASS_BYTES}, {CLASS_BYTES})")) % CLASSES
    mass = np.full(CLASSES, EXTRA)
    for row in counts.groupBy(ending.alias("c")).agg(F.sum(F.col("n") + EXTRA).alias("mass")).collect():
        mass[row.c] += row.mass
    for row in top[:own_symbols]:
        mass[_ending(row.word)] -= row.n + EXTRA
    return Vocabulary([r.word for r in top], np.array([r.n for r in top], float), len(own),
                      np.maximum(mass, EXTRA), totals[0], totals[1])


def _ending(word: bytes) -> int:
    return crc32(word[-CLASS_BYTES:]) % CLASSES


class Reader:
    """Turns texts into word numbers, and word numbers into symbols and log chances."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = v = vocabulary
        self.start = len(v.words)
        classes = np.fromiter(map(_ending, v.words[v.own_symbols:]), np.int32)
        self.known_symbols = np.concatenate([np.arange(v.own_symbols, dtype=np.int32), v.own_symbols + classes])
        self.total = v.tokens + EXTRA * (v.distinct + 1)
        self.forget()

    def forget(self) -> None:
        self.index = WordIndex(zip(self.vocabulary.words, range(self.start)))
        self.symbols = self.known_symbols

    def read(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of all texts end to end, each with an end, and their lengths."""
        if len(self.index) - self.start > REMEMBERED_WORDS:
            self.forget()
        before = len(self.index)
        codes, lengths = self.index.codes([[*ascii_words(t), END] for t in texts])
        new = np.fromiter(map(_ending, self.index.since(before)), np.int32, len(self.index) - before)
        self.symbols = np.concatenate([self.symbols, new + self.vocabulary.own_symbols])
        return codes, lengths


def _windows(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Cut each text into rows of WINDOW symbols, filled up with -1."""
    parts = -(-lengths // WINDOW)
    rows = np.repeat(np.cumsum(parts) - parts, lengths)
    place = np.arange(len(symbols)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out = np.full((int(parts.sum()), WINDOW), -1, np.int32)
    out[rows + place // WINDOW, place % WINDOW] = symbols
    return out


def expected_counts(states: States, rows: np.ndarray) -> States:
    """Expected numbers of first states, state changes and emissions, by forward-backward."""
    k = len(states.first)
    found = States(np.zeros(k), np.zeros((k, k)), np.zeros_like(states.emit))
    for start in range(0, len(rows), 4096):
        part = rows[start:start + 4096].T
        real = part >= 0
        seen = np.where(real[:, :, None], states.emit[part], 1.0)
        ahead = np.empty_like(seen)
        scale = np.empty(part.shape)
        for t in range(WINDOW):
            now = (ahead[t - 1] @ states.follow if t else states.first) * seen[t]
            scale[t] = now.sum(1)
            ahead[t] = now / scale[t][:, None]
        back = np.ones_like(ahead[0])
        share = np.empty_like(ahead)
        for t in range(WINDOW - 1, -1, -1):
            share[t] = ahead[t] * back
            if t:
                reach = seen[t] * back / scale[t][:, None]
                found.follow += (ahead[t - 1] * real[t][:, None]).T @ reach * states.follow
                back = reach @ states.follow.T
        found.first += share[0].sum(0)
        symbols, weights = part[real], share[real]
        for state in range(k):
            found.emit[:, state] += np.bincount(symbols, weights[:, state], len(found.emit))
    return found


def estimate(counts: States, background: np.ndarray) -> States:
    """The most likely chances for the counts, leaning a little on the overall symbol shares."""
    emit = counts.emit + 50 * background[:, None]
    follow = counts.follow + 1
    return States((counts.first + 1) / (counts.first + 1).sum(),
                  follow / follow.sum(1, keepdims=True), emit / emit.sum(0))


def train_states(docs: DataFrame, text_col: str, vocabulary: Vocabulary, states: int,
                 first_windows: int, passes: int) -> States:
    """Baum-Welch: settle on a bounded sample of windows, then learn from all documents.

    Each pass adds up expected counts in every task and sums them per symbol in Spark. The
    driver receives one row per symbol.
    """
    v = vocabulary
    shares = np.concatenate([v.counts[:v.own_symbols], v.class_mass])
    shares = shares / shares.sum()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(v)
        for batch in batches:
            codes, lengths = reader.read(batch.column(0).to_pylist())
            rows = _windows(reader.symbols[codes], lengths)
            yield pa.RecordBatch.from_arrays([pa.array(list(rows), pa.list_(pa.int32()))], ["row"])

    texts = docs.select(F.col(text_col).cast("binary").alias("text"))
    sparse = texts.where(F.pmod(F.xxhash64("text"), F.lit(max(1, v.tokens // (WINDOW * first_windows)))) == 0)
    sample = sparse.mapInArrow(cut, "row array<int>").orderBy(F.xxhash64("row"), "row").limit(first_windows)
    rows = np.array([r.row for r in sample.collect()], np.int32).reshape(-1, WINDOW)
    chance = np.random.default_rng(0)
    model = States(np.full(states, 1 / states), np.full((states, states), 0.1 / states) + 0.9 * np.eye(states),
                   shares[:, None] * chance.uniform(0.5, 1.5, (len(shares), states)))
    model.emit /= model.emit.sum(0)
    for _ in range(30):
        model = estimate(expected_counts(model, rows), shares)

    names = [f"s{i}" for i in range(states)]
    for _ in range(passes):
        def count(batches: Iterator[pa.RecordBatch], model=model) -> Iterator[pa.RecordBatch]:
            reader = Reader(v)
            total = States(np.zeros(states), np.zeros((states, states)), np.zeros_like(model.emit))
            for batch in batches:
                for at in range(0, batch.num_rows, 1000):
                    codes, lengths = reader.read(batch.column(0).slice(at, 1000).to_pylist())
                    own = expected_counts(model, _windows(reader.symbols[codes], lengths))
                    total = States(total.first + own.first, total.follow + own.follow, total.emit + own.emit)
            table = np.vstack([total.first, total.follow, total.emit])
            used = np.flatnonzero(table.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, table[used].T)], ["row", *names])

        table = np.zeros((1 + states + len(shares), states))
        summed = texts.mapInArrow(count, "row long, " + ", ".join(f"{n} double" for n in names))
        for row in summed.groupBy("row").agg(*[F.sum(n).alias(n) for n in names]).collect():
            table[row.row] = row[1:]
        model = estimate(States(table[0], table[1:1 + states], table[1 + states:]), shares)
    return model


def log_likelihoods(states: States, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """log10 of each symbol sequence's probability, by the scaled forward recursion.

    All sequences advance together; the longest come first, so those still running are the
    first ones.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    running = np.searchsorted(-lengths[order], -np.arange(int(lengths.max(initial=0))), side="left")
    total = np.zeros(len(lengths))
    now = np.empty(0)
    for t, n in enumerate(running.tolist()):
        now = (now[:n] @ states.follow if t else states.first) * states.emit[symbols[starts[:n] + t]]
        scale = now.sum(1)
        now /= scale[:, None]
        total[:n] += np.log10(scale)
    out = np.empty(len(lengths))
    out[order] = total
    return out


def score_documents(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    states: int = 8, known_words: int = 200_000, own_symbols: int = 20_000,
                    first_windows: int = 8_000, passes: int = 1) -> DataFrame:
    """The log10 probability of each text under a model of the `training` texts.

    Words are what stands between ASCII white space, with A-Z in lower case; each text has one
    end, which counts as a token. Returns the id, `n_tokens`, `n_known` (tokens seen in
    training), `train_tokens`, `base_score` (every token by its smoothed count alone) and
    `score` (the hidden states' likelihood of the whole text). A null text counts as empty.

    Tasks look up the commonest words, `known_words` at most. Counts of rarer ones come from a
    join; each of these is about one in `known_words` of all tokens at most, so no key is hot.
    """
    spark = docs.sparkSession
    counts_at, parts_at = new_run_dir(spark, "word-counts"), new_run_dir(spark, "text-scores")
    count_words(training, text_col).write.parquet(counts_at)
    counts = spark.read.parquet(counts_at)
    v = read_vocabulary(counts, known_words, own_symbols)
    model = train_states(training, text_col, v, states, first_windows, passes)
    id_type = docs.schema[id_col].dataType.simpleString()

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(v)
        base = np.log10((v.counts + EXTRA) / reader.total)
        classes = reader.known_symbols[v.own_symbols:] - v.own_symbols
        in_class = np.concatenate([np.zeros(v.own_symbols), np.log10(
            (v.counts[v.own_symbols:] + EXTRA) / v.class_mass[classes])])
        place = TaskContext.get().partitionId() << 36
        for batch in batches:
            for at in range(0, batch.num_rows, 4000):
                part = batch.slice(at, 4000)
                codes, lengths = reader.read(part.column(1).to_pylist())
                symbols, known = reader.symbols[codes], codes < reader.start
                own = np.where(known, codes, 0)
                classed = np.where(known, 0, symbols - v.own_symbols)
                # What a rare word adds is log10 of its count, known after the join, less these.
                base_part = np.where(known, base[own] if len(base) else 0, -np.log10(reader.total))
                class_part = np.where(known, in_class[own] if len(base) else 0, -np.log10(v.class_mass[classed]))
                rare = pa.array(list(reader.index.since(reader.start)), pa.binary()).take(
                    pa.array(codes[~known] - reader.start))
                n_rare = sums_by_document(~known, lengths)
                yield pa.RecordBatch.from_arrays([
                    pa.array(place + np.arange(part.num_rows)), part.column(0), pa.array(lengths),
                    pa.array(sums_by_document(known, lengths)), pa.array(sums_by_document(base_part, lengths)),
                    pa.array(log_likelihoods(model, symbols, lengths) + sums_by_document(class_part, lengths)),
                    pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(n_rare)]), pa.int32()), rare)],
                    ["row", "id", "n_tokens", "known", "base", "chain", "rare"])
                place += part.num_rows

    docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary")).mapInArrow(
        per_batch, f"row long, id {id_type}, n_tokens long, known long, base double, chain double, "
                   "rare array<binary>").write.parquet(parts_at)
    parts = spark.read.parquet(parts_at)
    rare = (
        parts.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
        .groupBy("row").agg(F.count("n").alias("seen"),
                            F.sum(F.log10(F.coalesce("n", F.lit(0)) + EXTRA)).alias("log_counts"))
    )
    added = F.coalesce("log_counts", F.lit(0.0))
    return parts.drop("rare").join(rare, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens",
        (F.col("known") + F.coalesce("seen", F.lit(0))).alias("n_known"),
        F.lit(v.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + added).alias("base_score"), (F.col("chain") + added).alias("score"))
