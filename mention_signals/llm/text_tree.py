"""Merkle trees over the sections, paragraphs and words of a text.

A paragraph is a line. A section is a run of paragraphs that ends where a paragraph's own
hash says so, so an edit moves no section borders but those beside it. The root hashes
the sections: equal texts have equal roots, and where roots differ, the differing sections
lead to the edited paragraphs, and those to the edited words.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A word with the character after it. Longer runs of letters, as in texts without spaces, are
#: cut, so that an edit in one leaves the rest comparable.
WORD = r"[\p{L}\p{M}\p{N}]{1,16}[^\p{L}\p{M}\p{N}]?|[^\p{L}\p{M}\p{N}]"
#: Low bits of a word's number: its length, and which of two compared texts it is from.
LENGTH_BITS, SIDE_BITS = 5, 1


def text_tree(text: Column) -> Column:
    """The tree of a text: its root, sections, their paragraphs, and the words of those.

    A word is a number made of its hash and its length. Null is read as ''.
    """
    paragraphs = F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda p: F.struct(
        F.md5(p).alias("hash"), F.transform(F.regexp_extract_all(p, F.lit(WORD), F.lit(0)), _number).alias("words")))
    # One paragraph in eight closes a section; the last one always does.
    closes = lambda p, i: F.right(F.get(p, i)["hash"], F.lit(1)).isin("0", "8") | (i == F.size(p) - 1)
    ends = lambda p: F.filter(F.sequence(F.lit(0), F.size(p) - 1), lambda i: closes(p, i))
    sections = _once(paragraphs, lambda p: _once(ends(p), lambda e: F.transform(_runs(p, e), lambda s: F.struct(
        F.md5(F.array_join(s["hash"], " ")).alias("hash"), s.alias("paragraphs")))))
    return _once(sections, lambda s: F.struct(
        F.sha2(F.array_join(s["hash"], " "), 256).alias("root"), s.alias("sections")))


def _number(word: Column) -> Column:
    low = LENGTH_BITS + SIDE_BITS
    return F.shiftleft(F.xxhash64(word), low).bitwiseOR(F.shiftleft(F.char_length(word).cast("long"), SIDE_BITS))


def _length(word: Column) -> Column:
    return F.shiftright(word, SIDE_BITS).bitwiseAND(F.lit((1 << LENGTH_BITS) - 1))


def _once(value: Column, use) -> Column:
    """`use(value)` with `value` evaluated once, however often `use` names it."""
    return F.get(F.transform(F.array(value), use), 0)


def _runs(items: Column, ends: Column) -> Column:
    """`items` cut after each of the places `ends`."""
    def run(end: Column, i: Column) -> Column:
        before = F.coalesce(F.get(ends, i - 1), F.lit(-1))
        return F.slice(items, before + 2, end - before)

    return F.transform(ends, run)


def root(tree: Column) -> Column:
    """The fingerprint of a whole text."""
    return tree["root"]


def _unpaired(a: Column, b: Column) -> Column:
    """What is left of two arrays of nodes once nodes of equal hash are struck out in pairs.

    Returns structs of `side` (0 for `a`, 1 for `b`) and `node`.
    """
    sided = lambda nodes, side: F.transform(nodes, lambda n, i: F.struct(
        n["hash"].alias("hash"), F.lit(side).alias("side"), i.alias("place")))
    ends = lambda x: F.filter(F.sequence(F.lit(0), F.size(x) - 1), lambda i: ~F.get(x, i)["hash"].eqNullSafe(
        F.get(x, i + 1)["hash"]))

    def left(same: Column) -> Column:
        # Those of `a` come first, so what one side has more of is at one end.
        more = F.size(same) - 2 * F.aggregate(same["side"], F.lit(0), lambda n, side: n + side)
        return F.slice(same, F.when(more >= 0, 1).otherwise(more), F.abs(more))

    groups = _once(F.sort_array(F.concat(sided(a, 0), sided(b, 1))), lambda x: _once(ends(x), lambda e: _runs(x, e)))
    return F.transform(F.flatten(F.transform(groups, left)), lambda x: F.struct(
        x["side"].alias("side"), F.when(x["side"] == 0, F.get(a, x["place"])).otherwise(F.get(b, x["place"])).alias("node")))


def _below(nodes: Column, side: int, children: str) -> Column:
    """The children of one side's nodes, end to end."""
    return F.flatten(F.filter(nodes, lambda x: x["side"] == side)["node"][children])


def _differing_paragraphs(a: Column, b: Column) -> Column:
    """The paragraphs that two trees do not share, looked for below differing sections only."""
    return _once(_unpaired(a["sections"], b["sections"]), lambda s: _once(
        F.struct(_below(s, 0, "paragraphs").alias("a"), _below(s, 1, "paragraphs").alias("b")),
        lambda p: _unpaired(p["a"], p["b"])))


def _shared_length(a: Column, b: Column) -> Column:
    """Characters in words that both arrays hold, each as often as both do."""
    both = F.sort_array(F.concat(a, F.transform(b, lambda w: w.bitwiseOR(F.lit(1)))))
    state = lambda word, spare, shared: F.struct(word.alias("word"), spare.alias("spare"), shared.alias("shared"))

    def add(seen: Column, w: Column) -> Column:
        # Of equal words those of `a` come first; each one of `b` takes one of them.
        word = w.bitwiseAND(F.lit(-2))
        spare = F.when(seen["word"] == word, seen["spare"]).otherwise(F.lit(0))
        return F.when(word == w, state(word, spare + 1, seen["shared"])).when(
            spare > 0, state(word, spare - 1, seen["shared"] + _length(w))).otherwise(
            state(word, F.lit(0), seen["shared"]))

    return F.aggregate(both, state(F.lit(0).cast("long"), F.lit(0), F.lit(0).cast("long")), add)["shared"]


def _words_length(words: Column) -> Column:
    return F.aggregate(words, F.lit(0).cast("long"), lambda n, w: n + _length(w))


def likeness(a: Column, b: Column) -> Column:
    """Share of the longer text, 0 to 1, in words that both hold; 1 for equal roots.

    Equal sections and paragraphs count whole; only the words of the others are compared.
    A word counts as often as both texts hold it.
    """
    length = lambda t: _words_length(F.flatten(F.flatten(t["sections"]["paragraphs"])["words"]))
    apart = lambda: _once(_differing_paragraphs(a, b), lambda p: _once(
        F.struct(_below(p, 0, "words").alias("a"), _below(p, 1, "words").alias("b")),
        lambda w: _words_length(w["a"]) - _shared_length(w["a"], w["b"])))
    share = _once(length(a), lambda n: F.try_divide(n - apart(), F.greatest(n, length(b))))
    return F.when(root(a) == root(b), F.lit(1.0)).otherwise(F.coalesce(share, F.lit(0.0)))


def edited_paragraphs(a: Column, b: Column) -> Column:
    """Hashes of the paragraphs of `b` that `a` lacks, found below differing sections only."""
    return F.filter(_differing_paragraphs(a, b), lambda x: x["side"] == 1)["node"]["hash"]


def with_next_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   rows_per_run: int = 500) -> DataFrame:
    """Give each document the text of the one with the next larger id, as `next_text`.

    The last document gets the first one's text. A null id sorts first; rows that repeat an
    id sort by a hash of their text. Returns the id, the text and `next_text`.

    Ids are cut into runs of about `rows_per_run` rows at approximate quantiles. The first
    row of each run is copied to the end of the run before it, so texts are shuffled once
    and no task sees more than whole runs.
    """
    spark = docs.sparkSession
    place = F.coalesce(F.col("_id").cast("double"), F.lit(float("-inf")))
    rows = docs.select(F.col(id_col).alias("_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    narrow = docs.select(F.col(id_col).cast("double").alias("_place"))
    runs = min(10_000, narrow.count() // rows_per_run + 1)
    shares = [i / runs for i in range(1, runs)]
    cuts = narrow.approxQuantile("_place", shares, 0.25 / runs) if shares else []
    splits = [float("-inf"), *sorted({0.0, *cuts}), float("inf")]  # needs one cut at least
    placed = Bucketizer(splits=splits, inputCol="_place", outputCol="_run").transform(
        rows.withColumn("_place", place)).withColumn("_tie", F.xxhash64("_text"))
    key = F.struct(F.col("_id").isNotNull().alias("known"), "_id", "_tie")
    firsts = sorted(placed.groupBy("_run").agg(F.min(key).alias("key")).collect(), key=lambda r: r[0])
    if not firsts:
        return docs.select(id_col, text_col).withColumn("next_text", F.lit(None).cast("string"))
    before = [firsts[-1], *firsts[:-1]]
    moves = spark.createDataFrame(
        [(f[0], f[1]["_id"], f[1]["_tie"], b[0]) for f, b in zip(firsts, before)],
        f"_run double, _id {dict(rows.dtypes)['_id']}, _tie long, _to double")
    copies = (
        placed.alias("p").join(F.broadcast(moves.alias("m")), (F.col("p._run") == F.col("m._run"))
                               & F.col("p._id").eqNullSafe(F.col("m._id"))
                               & (F.col("p._tie") == F.col("m._tie")))
        .select(F.col("_to").alias("_run"), F.lit(1).alias("_copy"), "p._id", "p._tie", "p._text")
    )
    in_order = Window.partitionBy("_run").orderBy("_copy", F.asc_nulls_first("_id"), "_tie")
    return (
        placed.select("_run", F.lit(0).alias("_copy"), "_id", "_tie", "_text").unionByName(copies)
        .withColumn("next_text", F.lead("_text").over(in_order))
        .where(F.col("_copy") == 0)
        .select(F.col("_id").alias(id_col), F.col("_text").alias(text_col), "next_text")
    )


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint each text, an edited copy of it, and compare both with the next document.

    The edited copy has its last half replaced by the start of the next document's text.
    Returns the id, `n_chars`, `edited_sha256`, the two fingerprints, `near_edited` and
    `near_next`.
    """
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring(F.col("_text"), F.lit(1), F.col("n_chars").cast("int") - half),
                      F.substring(F.col("next_text"), F.lit(1), half))
    return (
        with_next_text(docs, id_col, text_col)
        .select(F.col(id_col), F.col(text_col).alias("_text"), "next_text",
                F.char_length(text_col).cast("long").alias("n_chars"))
        .withColumn("_edited", edited)
        .select(id_col, "n_chars", F.sha2("_edited", 256).alias("edited_sha256"),
                F.array(F.struct(text_tree(F.col("_text")).alias("own"),
                                 text_tree(F.col("_edited")).alias("edited"),
                                 text_tree(F.col("next_text")).alias("next"))).alias("_trees"))
        .select(id_col, "n_chars", "edited_sha256", F.inline(F.transform("_trees", lambda t: F.struct(
            root(t["own"]).alias("fingerprint"), root(t["edited"]).alias("edited_fingerprint"),
            likeness(t["own"], t["edited"]).alias("near_edited"),
            likeness(t["own"], t["next"]).alias("near_next")))))
    )
