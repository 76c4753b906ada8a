"""Near-duplicate documents by the bits their shingles agree on."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mention_signals.llm.words import ascii_words
from mention_signals.operators.graph import connected_components
from mention_signals.sources.sinks import work_dir

#: Bits set in each byte value, one row per value, first bit first.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(words: list[bytes], shingle_words: int = 3, seed: int = 42) -> int:
    """The 64 majority bits of the hashes of all shingles, repeats included.

    Fewer words than a shingle holds make one shingle; no words give 0.
    """
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words))))))
    hashes = np.array([xxhash.xxh64_intdigest(s, seed) for s in shingles], ">u8")
    columns = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(columns[:, i], minlength=256) @ BYTE_BITS for i in range(8)])
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """Each row's id and its fingerprint as a signed long (`bits`)."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(ascii_words(t.as_py()), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(bits, np.uint64).view(np.int64))], ["id", "bits"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary")).mapInArrow(
        per_batch, f"id {id_type}, bits long")


def _cells(bits: Column, segment_bits: int) -> Column:
    """Keys of the grid cells within one step of a fingerprint's segment bit counts.

    A fingerprint is placed by the number of set bits in each segment. One differing bit
    moves it by one step, so two fingerprints that differ in at most two bits are at most
    two steps apart, and some cell lies within one step of both.
    """
    mask = (1 << segment_bits) - 1
    counts = F.array(*[F.bit_count(F.shiftrightunsigned(bits, i).bitwiseAND(F.lit(mask)))
                       for i in range(0, 64, segment_bits)])
    n = 64 // segment_bits
    # A cell's key is a weighted sum with fixed random odd weights: a step changes one term.
    # Unequal cells may share a key; the exact check removes what that adds.
    weights = np.random.default_rng(7).integers(1, 1 << 50, n).tolist()
    place = sum(F.get(counts, i).cast("long") * F.lit(w) for i, w in enumerate(weights))
    return F.transform(F.array(F.lit(0), *[F.lit(s * w) for w in weights for s in (1, -1)]),
                       lambda step: place + step)


def _differing(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def close_links(prints: DataFrame, segment_bits: int = 4, crowded: int = 64) -> DataFrame:
    """Links (a, b) that connect all fingerprints which differ in one or two bits.

    `prints` holds distinct fingerprints in `bits`. Candidates share a grid cell (see
    `_cells`); a bit count of their difference then decides. Where more than `crowded`
    fingerprints have equal bit counts, as in large families of near copies, comparing all
    pairs would grow with the family's square. Those are linked to each other through
    segments of a single bit: there, sharing a cell means differing in at most two bits, so
    each cell needs only links to its smallest member. No link between parts is lost.
    """
    spread = prints.withColumn("cells", _cells(F.col("bits"), segment_bits))
    home = F.get("cells", 0)
    full = spread.groupBy(home.alias("home")).agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") > crowded).select("home", F.lit(True).alias("dense"))
    marked = (
        spread.withColumn("home", home).join(full, "home", "left")
        .select("bits", "cells", F.coalesce("dense", F.lit(False)).alias("dense")).checkpoint()
    )
    near = marked.select("dense", F.col("bits").alias("b"), F.explode("cells").alias("cell"))
    sparse = near.where(~F.col("dense")).select(F.col("b").alias("a"), "cell")
    pairs = (
        sparse.join(near, "cell")
        .where((_differing("a", "b") <= 2) & ((F.col("a") < F.col("b")) | F.col("dense")))
        .select("a", "b")
    )
    flips = F.array(F.lit(0), *[F.lit(1 << i if i < 63 else -(1 << 63)) for i in range(64)])
    singles = marked.where("dense").select(
        "bits", F.explode(F.transform(flips, lambda f: F.col("bits").bitwiseXOR(f))).alias("cell"))
    stars = singles.join(singles.groupBy("cell").agg(F.min("bits").alias("a")), "cell").where(
        F.col("a") != F.col("bits")).select("a", F.col("bits").alias("b"))
    return pairs.unionByName(stars).distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 3, segment_bits: int = 4) -> DataFrame:
    """Each document's fingerprint and group: documents linked by at most two differing bits.

    Returns the id, `fingerprint` (16 hexadecimal digits) and `component_id`, the smallest id
    that can be reached over links. A null or empty text has fingerprint 0 and is linked like
    any other. Equal texts share one fingerprint, so copies are never paired. Rows that
    repeat are returned as often as they occur; a null id is never a group's id unless all
    its members lack one.
    """
    work_dir(docs.sparkSession)
    prints = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    classes = prints.groupBy("bits").agg(F.min("id").alias("first"))
    # Fingerprints are small but each makes many grid cells: deal them over as many tasks as texts had.
    dealt = classes.select("bits").repartition(prints.rdd.getNumPartitions(), "bits")
    linked = connected_components(close_links(dealt, segment_bits), "a", "b")
    groups = classes.join(linked, F.col("bits") == F.col("node"), "left").select(
        "bits", "first", F.coalesce("label", "bits").alias("label"))
    smallest = groups.groupBy("label").agg(F.min("first").alias("component_id"))
    members = groups.join(smallest, "label").select("bits", "component_id")
    return prints.join(members, "bits").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 3) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Of rows that repeat that id, one is kept, chosen by a hash of the row. Rows without an id are kept.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words).checkpoint()
    others = groups.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    first = docs.join(others, id_col, "left_anti").select(*docs.columns)
    repeated = groups.where(F.col(id_col) == F.col("component_id")).groupBy(id_col).agg(
        F.count(F.lit(1)).alias("n")).where("n > 1").select(id_col)
    if repeated.isEmpty():
        return first
    one = first.join(repeated, id_col, "left_semi").groupBy(id_col).agg(
        F.min_by(F.struct(*docs.columns), F.xxhash64(*docs.columns)).alias("row")).select("row.*")
    return first.join(repeated, id_col, "left_anti").select(*docs.columns).unionByName(one)
