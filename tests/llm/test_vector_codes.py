"""Vector codes against a plain search over all entries, and odd vectors."""

from __future__ import annotations

import math

import numpy as np

from mention_signals.llm import vector_codes

ROWS = "vec_id long, embedding array<float>, error string"


def plain_codes(vectors: dict[int, list[float]], parts: int, entries: int, rounds: int):
    """Codes, errors and codebooks by comparing every part with every entry in Python integers."""
    width = -(-max(map(len, vectors.values())) // parts)
    whole = {i: [math.floor(256 * x) for x in v] + [0] * (parts * width - len(v)) for i, v in vectors.items()}
    cut = lambda v, p: v[p * width:(p + 1) * width]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    books = [[cut(whole[i], p) for i in sorted(whole)[:entries]] for p in range(parts)]
    assign = lambda: {i: [min((distance(cut(v, p), e), n) for n, e in enumerate(books[p])) for p in range(parts)]
                      for i, v in whole.items()}
    for _ in range(rounds):
        near = assign()
        for p in range(parts):
            for n in range(len(books[p])):
                own = [cut(whole[i], p) for i in whole if near[i][p][1] == n]
                if own:
                    books[p][n] = [sum(x) // len(own) for x in zip(*own)]
    near = assign()
    return {i: ("".join(f"{n:02x}" for _, n in found), sum(d for d, _ in found)) for i, found in near.items()}, books


def compare(spark, vectors, parts, entries, rounds=2):
    df = spark.createDataFrame([(i, v, "x") for i, v in vectors.items()], ROWS).repartition(3)
    codebooks = vector_codes.learn_codebooks(df, parts=parts, entries=entries, rounds=rounds)
    codes, books = plain_codes(vectors, parts, entries, rounds)
    assert codebooks.tolist() == books
    assert {r.vec_id: (r.code, r.error) for r in vector_codes.encode_vectors(df, codebooks).collect()} == codes


def test_codes_equal_a_search_over_all_entries(spark):
    random = np.random.default_rng(4)
    compare(spark, {i: random.normal(0, 0.2, 24).astype("float32").tolist() for i in range(300)}, parts=4, entries=16)
    # Few distinct values, so that many distances tie; lengths that the parts do not divide.
    compare(spark, {i: random.integers(-1, 2, 5 + i % 2).astype("float32").tolist() for i in range(60)}, parts=2, entries=7)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, -0.5], "a"), (1, [0.5, -0.5], "a"), (2, None, "a"), (3, [nan, 1.0], "a"), (4, [None, 1.0], "a"),
            (5, [], "a"), (None, [3e38, -3e38], None), (6, [-inf, 0.0], "a")]
    df = spark.createDataFrame(rows, ROWS)
    codebooks = vector_codes.learn_codebooks(df, parts=2)
    coded = vector_codes.encode_vectors(df.withColumn("label", df.error), codebooks)
    assert coded.columns == ["vec_id", "label", "code", "error"]
    assert sorted((r.vec_id or 0, r.code, r.error) for r in coded.collect()) == [
        (0, "0303", 0), (1, "0000", 0), (1, "0000", 0), (5, "0202", 0)]
    none = df.where("vec_id = 2")
    assert vector_codes.encode_vectors(none, vector_codes.learn_codebooks(none)).collect() == []
