"""Approximate nearest neighbours with cross-polytope hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mention_signals.sources.sinks import work_dir


def _hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the row length is a power of two."""
    step = 1
    while step < x.shape[1]:
        pairs = x.reshape(len(x), -1, 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2)
        x = x.reshape(len(x), -1)
        step *= 2
    return x / np.sqrt(x.shape[1])


def nearest_axes(unit: np.ndarray, table: int, probes: int | None) -> np.ndarray:
    """The `probes` signed axes (all, if None) closest to each unit vector after the table's rotation.

    The rotation is three rounds of random signs and a Hadamard transform. Axis i is
    numbered 2i towards its negative end and 2i + 1 towards its positive end.
    """
    width = 1 << max(0, unit.shape[1] - 1).bit_length()
    turned = np.pad(unit, ((0, 0), (0, width - unit.shape[1])))
    for signs in np.random.default_rng(table).choice([-1.0, 1.0], (3, width)):
        turned = _hadamard(turned * signs)
    ends = np.stack([-turned, turned], 2).reshape(len(turned), -1)
    probes = min(probes or ends.shape[1], ends.shape[1])
    return np.argpartition(-ends, probes - 1, axis=1)[:, :probes]


def _hashed(vectors: DataFrame, tables: int, probes: int | None, used: int) -> DataFrame:
    """One row per vector, with its bucket keys (table and axis in one number) in the first `used` tables."""
    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if rows.empty:
                continue
            keys = [[] for _ in range(len(rows))]
            for _, same in rows.reset_index(drop=True).groupby(rows["vector"].map(len).to_numpy()):
                x = np.stack(same["vector"].to_numpy()).astype(np.float64)
                # Scaled by the largest component first, so tiny and huge vectors keep their direction.
                x /= np.abs(x).max(axis=1, keepdims=True)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                found = np.hstack([nearest_axes(x, t, probes) * tables + t for t in range(used)])
                for row, own in zip(same.index, found):
                    keys[row] = own
            yield rows.assign(keys=keys)

    return vectors.mapInPandas(per_batch, f"{_columns(vectors)}, keys array<long>")


def _columns(df: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in df.dtypes)


def _best_in_block(k: int):
    """Exact inner products of the queries and vectors that meet in one block."""
    def rank(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(vectors):
            ids = vectors["id"].to_numpy()
            order = np.argsort(ids, kind="stable")
            ids = ids[order]
            rows = np.stack(vectors["vector"].to_numpy()[order]).astype(np.float64)
            for start in range(0, len(queries), 256):
                part = queries.iloc[start:start + 256]
                asked = np.stack(part["vector"].to_numpy()).astype(np.float64)
                # einsum adds in one fixed order, so a pair scores the same in every block.
                scores = np.einsum("qd,vd->qv", asked, rows)
                own = part["id"].to_numpy()[:, None] == ids[None, :]
                scores[own] = -np.inf
                top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                best = np.take_along_axis(scores, top, 1)
                found.append(pd.DataFrame({
                    "query_id": np.repeat(part["id"].to_numpy(), top.shape[1]),
                    "id": ids[top].ravel(), "score": best.ravel()}))
        if not found:
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        every = pd.concat(found)
        return every[every["score"] > -np.inf]

    return rank


def _meetings(stored: DataFrame, asked: DataFrame, k: int, block_rows: int) -> DataFrame:
    """The best `k` stored vectors for each query in each block of the buckets where both lie."""
    blocks = lambda df, name: df.groupBy("bucket").agg(
        F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias(name))
    sizes = blocks(stored, "v_blocks").join(blocks(asked, "q_blocks"), "bucket")
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = asked.join(sizes, "bucket").withColumn("q_block", own("q_blocks")).withColumn("v_block", every("v_blocks"))
    right = stored.join(sizes.toDF(*sizes.columns), "bucket").withColumn("v_block", own("v_blocks")).withColumn("q_block", every("q_blocks"))
    block = ["bucket", F.size("vector").alias("width"), "q_block", "v_block"]
    id_type = dict(stored.dtypes)["id"]
    return left.groupBy(*block).cogroup(right.groupBy(*block)).applyInPandas(
        _best_in_block(k), f"query_id {id_type}, id {id_type}, score double")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding", tables: int = 16, probes: int = 8,
                       block_rows: int = 4096) -> DataFrame:
    """The `k` vectors with the largest inner product found for each query.

    Vectors count as unit vectors when hashed: each of `tables` random rotations files a
    vector under its nearest signed axis. A query looks under its `probes` nearest axes in
    every table, and everything found there is ranked by the exact inner product of the
    original vectors. More tables or probes find more and read more. A query that finds fewer
    than `k` vectors this way, as in small tables, looks under all axes instead, so it gets
    `k` answers or all there are. Meant for vectors of similar length, as embeddings are.

    Returns `query_id`, `rank` from 1, the id and `score`; ties go to the smaller id, and a
    query never finds its own id. Vectors that are null, empty, zero or hold a null or
    non-finite component take no part, nor do rows without an id; repeated rows count once.
    Only vectors of the query's length are compared.

    Of equal vectors only the k + 1 smallest ids can appear in an answer, so the others are
    left out as candidates. A bucket with over `block_rows` vectors or queries is split into
    blocks that are searched as separate tasks.
    """
    work_dir(vectors.sparkSession)
    usable = lambda df: df.select(
        F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(
        F.col("id").isNotNull() & (F.size("vector") > 0)
        & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
        & F.exists("vector", lambda x: x != 0)).distinct()
    copies = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("id")
    candidates = usable(vectors).withColumn("copy", F.row_number().over(copies)).where(
        F.col("copy") <= k + 1).drop("copy")
    spread = lambda df, *how: df.transform(_hashed, tables, *how).checkpoint().select(
        "id", "vector", F.explode("keys").alias("bucket"))
    stored, wanted = spread(candidates, 1, tables), usable(queries)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = lambda asked: (
        _meetings(stored, asked, k, block_rows).groupBy("query_id", "id").agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    )
    found = ranked(spread(wanted, probes, tables)).checkpoint()
    full = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    short = wanted.join(full, "id", "left_anti").select("id", "vector").checkpoint()
    if not short.isEmpty():
        # All axes of one table lead to every vector.
        found = found.join(short.select(F.col("id").alias("query_id")).distinct(), "query_id", "left_anti").select(
            *found.columns).unionByName(ranked(spread(short, None, 1)))
    return found.select("query_id", "rank", F.col("id").alias(id_col), "score")
