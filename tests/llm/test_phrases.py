"""Phrase counts and scores against counting every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from mention_signals.llm import phrases

DOCS = "doc_id long, text string, lang string, n string"


def every_count(rows, longest=4):
    counts = Counter()
    for _, text, lang, _ in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und", ""] += len(words)
            for size in range(1, longest + 1):
                counts.update((lang or "und", " ".join(words[i:i + size])) for i in range(len(words) - size + 1))
    return counts


def every_score(counts, min_count, first):
    """Ranked phrases by the definition, each compared with all longer ones."""
    held = {k: a for k, a in counts.items() if " " in k[1] and a >= min_count}
    rows = []
    for (lang, phrase), a in held.items():
        if any(g == lang and len(p) > len(phrase) and f" {phrase} " in f" {p} " and 100 * f >= 80 * a
               for (g, p), f in held.items()):
            continue
        words = phrase.split(" ")
        cuts = [(counts[lang, " ".join(words[:k])], counts[lang, " ".join(words[k:])]) for k in range(1, len(words))]
        score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
        rows.append((lang, -score, -a, phrase.encode(), left, right))
    out, rank = [], Counter()
    for lang, score, a, phrase, left, right in sorted(rows):
        rank[lang] += 1
        if rank[lang] <= first:
            out.append((lang, rank[lang], phrase.decode(), -a, left, right, counts[lang, ""], -score))
    return out


@pytest.fixture(scope="module")
def rows():
    choose = random.Random(3)
    words = ["The", "cat", "ÉTÉ", "x y", "of", "a$", "sat", "\u0001", "猫", "End"]
    signs = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", "!? "]
    made = [(i, "".join(choose.choice(words[:4 + i % 7]) + choose.choice(signs) for _ in range(choose.randrange(60))),
             choose.choice(["en", "fr", None]), "x") for i in range(200)]
    common = [(i, "one very common phrase of many words", "en", "x") for i in range(300, 420)]
    return made + common + [(1, None, "en", None), (2, "", None, None), (None, "The cat. The cat", "en", None),
                            (9, "of " * 3000, "fr", None), (9, "of " * 3000, "fr", None), (10, "?!", "none", None)]


@pytest.mark.parametrize("sample_every, table_bits", [(2, 20), (10_000_000, 20), (2, 15)])
def test_counts_are_exact_whatever_is_proposed(spark, rows, sample_every, table_bits):
    found = phrases.frequent_phrases(
        spark.createDataFrame(rows, DOCS).repartition(5), 12, sample_every=sample_every, table_bits=table_bits)
    want = {k: n for k, n in every_count(rows).items() if n >= 12 or not k[1]}
    got = found.collect()
    assert len(got) == len(want) and {(r.group, r.phrase): r.n for r in got} == want


def test_ranking_equals_comparing_all_phrases(spark, rows):
    counts = phrases.frequent_phrases(spark.createDataFrame(rows, DOCS), 12, table_bits=20)
    got = [tuple(r) for r in phrases.collocations(counts, first=15).collect()]
    assert sorted(got) == sorted(every_score(every_count(rows), 12, 15))
    assert phrases.collocations(phrases.frequent_phrases(spark.createDataFrame([], DOCS), table_bits=20)).collect() == []
