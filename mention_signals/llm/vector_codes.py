"""Compressing vectors to short codes, in whole numbers from end to end.

A vector becomes integers and is cut into parts. Each part is replaced by the number of the
nearest entry in that part's codebook. Distances are measured after a Walsh-Hadamard transform,
which keeps them exact but for a known factor and gathers most of a difference in few terms, so
most entries can be ruled out before all terms are added up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Integers per unit of a component.
SCALE = 256
#: A part's length times its largest integer stays below this, so squared sums fit 64 bits.
LARGEST = 1 << 28


def _hadamard(x: np.ndarray) -> np.ndarray:
    """Integer Walsh-Hadamard transform of each row, in sequency order.

    Rows are padded with zeros to a power of two. Squared distances grow by that length.
    """
    length = 1 << max(0, x.shape[1] - 1).bit_length()

    def transform(rows: np.ndarray) -> np.ndarray:
        step = 1
        while step < length:
            a, b = np.moveaxis(rows.reshape(len(rows), -1, 2, step), 2, 0)
            rows = np.stack([a + b, a - b], 2).reshape(len(rows), length)
            step *= 2
        return rows

    waves = transform(np.eye(length, dtype=np.int64))
    sequency = np.argsort((np.diff(waves, axis=0) != 0).sum(0), kind="stable")
    return transform(np.pad(x, ((0, 0), (0, length - x.shape[1]))))[:, sequency]


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest codebook entry of each part and its exact squared distance; ties go to the first.

    The entry that looks best after one term sets a limit. Terms are then added for all others,
    and an entry is out as soon as its sum passes the limit.
    """
    x, e = _hadamard(parts), _hadamard(entries)
    sums = (x[:, :1] - e[:, 0]) ** 2
    limit = ((x - e[sums.argmin(1)]) ** 2).sum(1)
    row, entry = np.nonzero(sums <= limit[:, None])
    sums = sums[row, entry]
    for term in range(1, x.shape[1]):
        sums += (x[row, term] - e[entry, term]) ** 2
        open_ = sums <= limit[row]
        row, entry, sums = row[open_], entry[open_], sums[open_]
    best = np.minimum.reduceat(sums, np.searchsorted(row, np.arange(len(x))))
    won = sums == best[row]
    _, first = np.unique(row[won], return_index=True)
    return entry[won][first], best // x.shape[1]


def _parts(vectors: pa.Array, parts: int, width: int) -> np.ndarray:
    """The integer parts (row, part, position) of float vectors; short ones end in zeros."""
    lengths = vectors.value_lengths().to_numpy()
    row = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    most = LARGEST // (1 << max(0, width - 1).bit_length())
    whole = np.zeros((len(lengths), parts * width), np.int64)
    values = vectors.flatten().to_numpy().astype(np.float64)
    whole[row, place] = np.clip(np.floor(np.clip(values, -most, most) * SCALE), -most, most)
    return whole.reshape(len(lengths), parts, width)


def _assign(whole: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry numbers and squared distances of each row's parts."""
    found = [nearest_entries(whole[:, p], entries) for p, entries in enumerate(codebooks)]
    return np.stack([e for e, _ in found], 1), np.stack([d for _, d in found], 1)


def usable(vectors: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """Rows whose vector is present and holds finite components only."""
    return vectors.where(F.col(vector_col).isNotNull() & F.forall(
        vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)))


def learn_codebooks(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    parts: int = 16, entries: int = 64, rounds: int = 2) -> np.ndarray:
    """Codebooks (part, entry, position) that fit the vectors, in integers.

    They start as the vectors of the smallest ids. Each round assigns every part of every vector
    to its nearest entry and moves the entry to the floored mean of its parts. Tasks add up their
    own parts, so only `parts` times `entries` sums reach the driver from each of them.

    Vectors with a null or non-finite component are left out. Lengths that `parts` does not divide,
    and vectors shorter than the longest, count as if they ended in zeros. Repeated rows count each
    time; those with one id are ordered by their vectors. There are fewer entries if there are
    fewer vectors, and none for an empty table.
    """
    rows = usable(vectors, vector_col).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    width = max(1, -(-(rows.agg(F.max(F.size("vector"))).first()[0] or 0) // parts))
    first = rows.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()
    codebooks = _parts(pa.array([r.vector for r in first], pa.list_(pa.float64())), parts, width).swapaxes(0, 1)

    def totals(known: np.ndarray):
        def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums, counts = np.zeros((known[..., 0].size, width), np.int64), np.zeros(known[..., 0].size, np.int64)
            for batch in batches:
                if batch.num_rows:
                    whole = _parts(batch.column(0), parts, width)
                    slots = _assign(whole, known)[0] + np.arange(parts) * known.shape[1]
                    np.add.at(sums, slots.ravel(), whole.reshape(-1, width))
                    counts += np.bincount(slots.ravel(), minlength=len(counts))
            held = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(held), pa.array(counts[held]), pa.array(list(sums[held]), pa.list_(pa.int64()))],
                ["slot", "rows", "sums"])
        return per_task

    for _ in range(rounds if len(first) else 0):
        found = rows.select("vector").mapInArrow(totals(codebooks), "slot long, rows long, sums array<long>").groupBy(
            "slot").agg(F.sum("rows"), *[F.sum(F.col("sums")[i]) for i in range(width)]).collect()
        moved = codebooks.reshape(-1, width).copy()
        for slot, count, *sums in found:
            moved[slot] = np.array(sums) // count
        codebooks = moved.reshape(codebooks.shape)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray, vector_col: str = "embedding") -> DataFrame:
    """Each usable row of `vectors` with its `code` instead of the vector, and the code's `error`.

    `code` has two hexadecimal digits for each part, and `error` is the squared distance between
    the vector's integers and those that the code stands for. Components over a quarter of a million
    (less for parts of more than 4) count as that much. Columns named `code` or `error` are replaced.
    """
    parts, _, width = codebooks.shape
    kept = [c for c in vectors.columns if c not in (vector_col, "code", "error")]
    kinds = "".join(f"`{name}` {kind}, " for name, kind in vectors.select(*kept).dtypes)

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                entries, distances = _assign(_parts(batch.column(0), parts, width), codebooks)
                codes = [row.tobytes().hex() for row in entries.astype(np.uint8)]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[1:], pa.array(codes), pa.array(distances.sum(1))], [*kept, "code", "error"])

    return usable(vectors, vector_col).select(vector_col, *kept).mapInArrow(
        per_batch, f"{kinds}code string, error long")
