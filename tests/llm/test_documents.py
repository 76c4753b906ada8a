"""Line removal, near duplicates and text trees against brute-force versions on small made-up rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from random import Random

import pytest
import xxhash
from pyspark.sql import functions as F

from mention_signals.llm import line_dedup, simhash, text_tree

LONG = "Subscribe to our newsletter"
ROWS = [
    (3, f"first line here\n{LONG}\nshort\nlast", "a"),
    (1, f"  {LONG.upper()}\t\n{LONG}\nown words of one", "b"),
    (2, f"short\n{LONG}\n\nZoë ÉCOLE fermée", "c"),
    (4, "Zoë ÉCOLE fermée\nZoë école fermée", None),
    (5, None, "e"),
    (6, "", "f"),
    (7, LONG, "g"),
    (7, LONG, "g"),
    (None, LONG, "h"),
]


@pytest.fixture
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, n_lines string")


def test_shared_lines_stay_in_the_smallest_document_only(docs):
    got = {(r.doc_id, r.n_lines, r.n_dropped, r.text) for r in line_dedup.drop_shared_lines(docs).collect()}
    assert got == {
        (3, 4, 1, "first line here\nshort\nlast"),
        (1, 3, 0, ROWS[1][1]),
        (2, 4, 1, "short\n\nZoë ÉCOLE fermée"),
        (4, 2, 1, "Zoë école fermée"),
        (5, 1, 0, None),
        (6, 1, 0, ""),
        (7, 1, 1, ""),
        (None, 1, 0, LONG),
    }


def test_line_removal_keeps_repeated_rows_and_takes_a_threshold(docs):
    assert line_dedup.drop_shared_lines(docs).count() == len(ROWS)
    strict = line_dedup.drop_shared_lines(docs, min_documents=5)
    assert strict.agg(F.sum("n_dropped")).first()[0] == 0


def test_line_removal_equals_brute_force(spark):
    random = Random(5)
    pool = ["a line that many share", "A Line That Many Share  ", "\tanother shared line", "another shared line\r",
            "short", "", "   ", "ten chars!", "nine char", "ÉCOLE fermée", "école fermée", "\u00a0another shared line"]
    texts = {i: "\n".join(random.choice([*pool, f"own line of document {i}"]) for _ in range(random.randint(1, 12)))
             for i in range(60)}
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    key = lambda line: line.strip(" \t\n\v\f\r").translate(fold)
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in text.split("\n"):
            holders[key(line)].add(i)
    stays = lambda i, line: len(key(line)) < 10 or i == min(holders[key(line)])
    got = {r.doc_id: r for r in line_dedup.drop_shared_lines(
        spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(7)).collect()}
    for i, text in texts.items():
        lines = text.split("\n")
        kept = [line for line in lines if stays(i, line)]
        assert (got[i].n_lines, got[i].n_dropped, got[i].text) == (len(lines), len(lines) - len(kept), "\n".join(kept))


def test_operators_take_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert line_dedup.drop_shared_lines(none).count() == 0
    assert simhash.near_duplicate_groups(none).count() == 0
    assert text_tree.compare_with_edits(none).count() == 0


def test_a_long_text_with_many_shared_lines(spark):
    lines = [f"shared line number {i}" if i % 3 else f"own line number {i}" for i in range(30_000)]
    docs = spark.createDataFrame([(2, "\n".join(lines)), (1, "\n".join(x for x in lines if x[0] == "s"))],
                                 "doc_id long, text string")
    kept = {r.doc_id: r for r in line_dedup.drop_shared_lines(docs).collect()}
    assert kept[2].n_dropped == 20_000
    assert kept[2].text == "\n".join(x for x in lines if x[0] == "o")


def slow_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_a_direct_count(spark):
    texts = ["", None, " \t ", "One", "one two", "The the the the", "a b c d e f g " * 50, "É é È", "x" * 9000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.fingerprint for r in simhash.near_duplicate_groups(docs).collect()}
    assert got == {i: f"{slow_fingerprint(t):016x}" for i, t in enumerate(texts)}


@pytest.mark.parametrize("crowded", [0, 3, 64])
def test_links_join_what_brute_force_joins(spark, crowded):
    import numpy as np

    from mention_signals.operators.graph import connected_components

    random = np.random.default_rng(5)
    values = set(random.integers(-(1 << 63), (1 << 63) - 1, 40).tolist()) | {0, -1}
    for base in list(values)[:12]:  # families of close fingerprints, some of them far apart inside
        for _ in range(12):
            flipped = base & (1 << 64) - 1
            for bit in random.choice(64, random.integers(1, 5), replace=False).tolist():
                flipped ^= 1 << bit
            values.add(flipped - (1 << 64) if flipped >> 63 else flipped)
    values = sorted(values)
    parent = {v: v for v in values}

    def find(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a in values:
        for b in values:
            if bin((a ^ b) & (1 << 64) - 1).count("1") <= 2:
                low, high = sorted((find(a), find(b)))
                parent[high] = low
    prints = spark.createDataFrame([(v,) for v in values], "bits long")
    links = connected_components(simhash.close_links(prints, crowded=crowded), "a", "b")
    got = {r.node: r.label for r in links.collect()}
    assert {v: got.get(v, v) for v in values} == {v: find(v) for v in values}


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(5, text, 1), (3, text, 2), (9, text + " end", 3), (8, "something else", 4), (None, text, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {3, 8, None}


def test_edited_copies_and_fingerprints(spark):
    texts = {4: "First sentence. Second one!\nThird line", 1: "", 13: None, 7: "añb", 12: "añb", 20: "🙂 odd"}
    rows = [(k, v, "x") for k, v in texts.items()]
    got = {r.doc_id: r for r in text_tree.compare_with_edits(
        spark.createDataFrame(rows, "doc_id long, text string, next_text string")).collect()}
    order = sorted(texts)
    for place, key in enumerate(order):
        text, after = texts[key] or "", texts[order[(place + 1) % len(order)]] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert got[key].n_chars == len(text)
        assert got[key].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (got[key].fingerprint == got[key].edited_fingerprint) == (text == edited)
        assert 0 <= got[key].near_edited <= 1
    assert got[7].fingerprint == got[12].fingerprint and got[7].near_next == 1.0
    assert len({r.fingerprint for r in got.values()}) == len({t or "" for t in texts.values()})


def test_next_text_crosses_run_borders(spark):
    rows = [(i * 3, f"text {i}") for i in range(97)]
    got = {r.doc_id: r.next_text for r in text_tree.with_next_text(
        spark.createDataFrame(rows, "doc_id long, text string"), rows_per_run=5).collect()}
    assert got == {i * 3: f"text {(i + 1) % 97}" for i in range(97)}


def test_differing_branches_lead_to_the_edited_paragraph(spark):
    before = [f"paragraph {i}" for i in range(200)]
    after = [*before[:120], "changed here", *before[121:]]
    row = spark.createDataFrame([("\n".join(before), "\n".join(after))], "a string, b string").select(
        text_tree.edited_paragraphs(text_tree.text_tree(F.col("a")), text_tree.text_tree(F.col("b"))).alias("new"),
        text_tree.likeness(text_tree.text_tree(F.col("a")), text_tree.text_tree(F.col("b"))).alias("near")).first()
    assert row.new == [hashlib.md5(b"changed here").hexdigest()]
    assert 0.95 < row.near < 1


def test_likeness_counts_words_below_differing_branches(spark):
    def words(text: str) -> Counter:
        return Counter(w for p in text.split("\n") for w in re.findall(r"\w{1,16}\W?|\W", p))

    # Made-up texts: no punctuation, one repeated sentence, no spaces, moved and repeated lines.
    plain = " ".join(f"word{i}" for i in range(60))
    lines = [f"paragraph {i % 70}" for i in range(200)]
    pairs = [
        (plain, plain[:len(plain) // 2] + " and quite another end"),
        ("Same again. " * 40, "Same again. " * 20 + "Now it differs. " * 15),
        ("x" * 900, "x" * 448 + "y" * 452),
        ("\n".join(lines), "\n".join([*lines[90:], "new line", *lines[:60], *lines[:9]])),
        ("one two", "three"),
        ("", "three"),
    ]
    tree = {name: text_tree.text_tree(F.col(name)) for name in "ab"}
    got = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, a string, b string").select(
        "i", text_tree.likeness(tree["a"], tree["b"]).alias("near")).collect()
    for i, near in got:
        a, b = map(words, pairs[i])
        length = lambda counts: sum(len(w) * n for w, n in counts.items())
        assert near == pytest.approx(length(a & b) / max(length(a), length(b)))
        assert near > 0.45 or i > 3
