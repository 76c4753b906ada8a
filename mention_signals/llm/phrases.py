"""Phrases whose words keep company: exact counts of frequent phrases, and how firmly they hold.

A phrase can only be frequent if its shorter parts are. Counting a sample of the texts first
proposes the phrases that are likely to be frequent. A pass over all texts then counts those and,
as a border, every other phrase whose shorter parts are all proposed. A last pass writes out the
frequent ones. Where a border phrase turned out to be frequent, longer phrases around it were
missed; that pass counts them too, growing them word by word until nothing is left to add.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from mention_signals.llm.sampling import first_rows
from mention_signals.llm.words import split_words
from mention_signals.sources.sinks import work_dir

#: Signs and line ends that no phrase crosses, all turned into line feeds.
PIECE_ENDS = bytes.maketrans(b".,;:!?\x0b\x0c\r", b"\n" * 9)
#: Texts looked at together; a phrase that recurs among them leaves the task once.
BLOCK_BYTES = 8 << 20
#: An odd number that spreads the hash of a phrase before the next word's is added.
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def _holds(table: np.ndarray | None, hashes: np.ndarray) -> np.ndarray:
    """Whether each phrase is proposed; all are without a table.

    Phrases that share a bit make more seem proposed than are. They are counted too, so this
    costs time at worst and never loses a phrase.
    """
    if table is None:
        return np.ones(len(hashes), bool)
    places = (hashes >> np.uint64(62 - len(table).bit_length())).astype(np.int64)
    return (table[places >> 3] >> (places & 7) & 1).astype(bool)


class Runs:
    """The runs of words in some texts, grown by one word at a time."""

    def __init__(self, texts: list[bytes], seed: int):
        self.words, self.codes, lengths = split_words(
            b"\n".join(texts).lower().translate(PIECE_ENDS).split(b"\n"))
        words = self.words.to_pylist()
        self.own = np.fromiter((xxh3_64_intdigest(w, seed) for w in words), np.uint64, len(words))[self.codes]
        self.left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(self.codes))
        self.hashes = np.zeros(len(self.codes), np.uint64)

    def grow(self, size: int, inside: np.ndarray) -> np.ndarray:
        """Where runs of `size` words start whose first and last part are both `inside`."""
        at = np.flatnonzero(inside[:-1] & inside[1:] & (self.left >= size))
        self.hashes[at] = (self.hashes[at] ^ self.hashes[at] >> np.uint64(31)) * SPREAD + self.own[at + size - 1]
        return at

    def mark(self, at: np.ndarray | slice, values: np.ndarray | bool) -> np.ndarray:
        marks = np.zeros(len(self.codes) + 1, bool)
        marks[at] = values
        return marks

    def phrases(self, at: np.ndarray, size: int) -> tuple[pa.Array, np.ndarray]:
        """The distinct phrases of `size` words that start there, and how often each does."""
        word_bits = len(self.words).bit_length()
        keys, used = self.codes[at], word_bits
        for i in range(1, size):
            if used + word_bits > 63:
                keys, used = pd.factorize(keys)[0].astype(np.int64), len(at).bit_length()
            keys, used = keys << word_bits | self.codes[at + i], used + word_bits
        numbers, found = pd.factorize(keys)
        starts = np.empty(len(found), np.int64)
        starts[numbers] = at
        parts = [self.words.take(pa.array(self.codes[starts + i])) for i in range(size)]
        return (pc.binary_join_element_wise(*parts, pa.scalar(" ", self.words.type)) if size > 1 else parts[0],
                np.bincount(numbers, minlength=len(found)))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """The non-empty texts of each group, in blocks of bounded size."""
    waiting: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for group, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            if text := text.as_py():
                waiting.setdefault(group, []).append(text)
                size += len(text)
                if size >= BLOCK_BYTES:
                    yield from waiting.items()
                    waiting, size = {}, 0
    yield from waiting.items()


def _seed(group: str) -> int:
    return xxh3_64_intdigest(group.encode())


def _hash_counts(longest: int, proposed=None):
    """Counts, by hash, of the phrases whose shorter parts are all proposed."""
    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, texts in _blocks(batches):
            runs = Runs(texts, _seed(group))
            inside = runs.mark(slice(None), True)
            for size in range(1, longest + 1):
                at = runs.grow(size, inside)
                numbers, hashes = pd.factorize(runs.hashes[at])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.array(np.bincount(numbers, minlength=len(hashes)))], ["hash", "n"])
                inside = runs.mark(at, _holds(proposed and proposed.value, runs.hashes[at]))
    return per_task


def _phrase_counts(longest: int, proposed, frequent):
    """Counts of the frequent phrases, and of those that were not counted before.

    The latter have parts that are frequent without having been proposed, or parts that were
    not counted before either.
    """
    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, texts in _blocks(batches):
            runs = Runs(texts, _seed(group))
            inside = before = runs.mark(slice(None), True)
            found = [(pa.array([""], runs.words.type), np.array([len(runs.codes)]))]
            for size in range(1, longest + 1):
                at = runs.grow(size, inside)
                counted = before[at] & before[at + 1]
                wanted = ~counted | _holds(frequent.value, runs.hashes[at])
                found.append(runs.phrases(at[wanted], size))
                inside = runs.mark(at, wanted)
                before = runs.mark(at, counted & _holds(proposed.value, runs.hashes[at]))
            for phrases, counts in found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([group]).take(pa.array(np.zeros(len(counts), np.int64))), phrases.cast(pa.string()),
                     pa.array(counts)], ["group", "phrase", "n"])
    return per_task


def _table(hashes: DataFrame, table_bits: int) -> np.ndarray:
    """2 ** `table_bits` bits, set where the column `hash` leads. Spark makes them in pieces of 4 KB."""
    table = np.zeros(1 << table_bits - 3, np.uint8)
    place = F.shiftrightunsigned("hash", 64 - table_bits) + 1
    bits = hashes.select(F.bitmap_bucket_number(place).alias("piece"), F.bitmap_bit_position(place).alias("bit"))
    for piece, part in bits.repartition("piece").groupBy("piece").agg(F.bitmap_construct_agg("bit")).collect():
        table[(piece - 1) * len(part):piece * len(part)] = np.frombuffer(part, np.uint8)
    return table


def frequent_phrases(docs: DataFrame, min_count: int = 30, longest: int = 4, sample_every: int = 8, table_bits: int = 27,
                     group_col: str = "lang", text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """How often each phrase of up to `longest` words occurs in each group of texts.

    Returns `group`, `phrase` and `n` for every phrase found at least `min_count` times, and each
    group's number of words under the empty phrase. Counts are exact: the sample (one text in
    `sample_every`) only decides in which pass a phrase is counted. Proposed and frequent phrases are
    kept as 2 ** `table_bits` bits each, whatever the size of the input.

    Letters A-Z count as lower case. Words stand between spaces and tabs, and phrases end at
    `.,;:!?` and line ends. Null and empty texts hold no words, a null group is `und`, and
    repeated rows count each time.
    """
    work_dir(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.coalesce(F.col(group_col).cast("string"), F.lit("und")).alias("group"),
                        F.col(text_col).cast("binary").alias("text"))
    sample = texts.where(F.pmod(F.xxhash64(F.col(id_col), F.col(text_col)), F.lit(sample_every)) == 0)
    counted = lambda rows, at_least, *known: _table(
        rows.mapInArrow(_hash_counts(longest, *known), "hash long, n long").groupBy("hash").agg(
            F.sum("n").alias("n")).where(F.col("n") >= at_least), table_bits)
    proposed = context.broadcast(counted(sample, max(2, round(min_count / sample_every))))
    frequent = context.broadcast(counted(texts, min_count, proposed))
    return texts.mapInArrow(_phrase_counts(longest, proposed, frequent), "group string, phrase string, n long").groupBy(
        "group", "phrase").agg(F.sum("n").alias("n")).where(
        (F.col("n") >= min_count) | (F.col("phrase") == "")).checkpoint()


def collocations(counts: DataFrame, covered_pct: int = 80, first: int = 2000) -> DataFrame:
    """Each group's `first` phrases of two or more words, those that hold together best first.

    `counts` come from `frequent_phrases`. Cutting a phrase in two gives the counts `l` and `r` of
    its parts; `score` is 2,000,000 times its own count `a` over their sum, rounded down, for the
    cut where that is least. A phrase is left out if a longer one around it is found at
    least `covered_pct` percent as often. Ties go to the higher count, then to byte order.
    `n` is the group's number of words.
    """
    size = F.size(F.split("phrase", " ", -1))
    phrases = counts.where(F.col("phrase") != "").withColumn("size", size)
    long_ones = phrases.where("size > 1").withColumnRenamed("n", "a")
    part = lambda words: F.expr(f"substring_index(phrase, ' ', {words})")
    cuts = long_ones.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).withColumns(
        {"left": part("cut"), "right": part("cut - size")})
    known = lambda name, n: phrases.select("group", F.col("phrase").alias(name), F.col("n").alias(n))
    exact = "(2000000BD * cast(a as decimal(20))) div (cast(l as decimal(20)) + cast(r as decimal(20)))"
    weakest = cuts.join(known("left", "l"), ["group", "left"]).join(known("right", "r"), ["group", "right"]).groupBy(
        "group", "phrase", "a").agg(F.min(F.struct(F.expr(exact).alias("score"), "cut", "l", "r")).alias("w"))
    # Phrases one word longer are enough: what is longer still is found no more often than they are.
    around = long_ones.where("size > 2").select(
        "group", F.explode(F.array(part("size - 1"), part("1 - size"))).alias("phrase"), "a").groupBy(
        "group", "phrase").agg(F.max("a").alias("longer"))
    free = weakest.join(around, ["group", "phrase"], "left").where(
        F.coalesce(F.expr(f"100BD * cast(longer as decimal(20)) < {covered_pct}BD * cast(a as decimal(20))"), F.lit(True)))
    best = first_rows(free.select("group", "phrase", "a", "w.l", "w.r", "w.score"), "group",
                      [F.desc("score"), F.desc("a"), F.asc("phrase")], first)
    total = counts.where(F.col("phrase") == "").select("group", "n")
    return best.join(total, "group").select("group", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
