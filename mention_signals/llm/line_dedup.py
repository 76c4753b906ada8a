"""Removing lines that many documents share, such as navigation, licences and banners."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mention_signals.sources.sinks import new_run_dir

ASCII_SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends, with A-Z in lower case."""
    bare = F.btrim(line, F.lit(ASCII_SPACE))
    all_ascii = F.octet_length(bare) == F.char_length(bare)
    # lower() also changes letters outside A-Z, but an all-ASCII line has none.
    return F.when(all_ascii, F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def _without(lines: Column, dropped: Column) -> Column:
    """The lines whose positions are not in the sorted array `dropped`, in order.

    Takes the runs between dropped positions, so the cost is linear in the lines.
    """
    def runs(parts: Column) -> Column:
        cuts = parts["cuts"]
        return F.flatten(F.transform(
            F.sequence(F.lit(1), F.size(cuts) - 1),
            lambda i: F.slice(parts["lines"], F.get(cuts, i - 1) + 2,
                              F.get(cuts, i) - F.get(cuts, i - 1) - 1)))

    cuts = F.concat(F.array(F.lit(-1)), dropped, F.array(F.size(lines)))
    # A lambda's argument is evaluated once, so the text is split once per document.
    return F.get(F.transform(F.array(F.struct(lines.alias("lines"), cuts.alias("cuts"))), runs), 0)


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_chars: int = 10, min_documents: int = 2) -> DataFrame:
    """Keep a line that several documents share only in the document with the smallest id.

    Lines are compared by `line_key`; keys shorter than `min_chars` characters, or found in
    fewer than `min_documents` documents, lose nothing. Returns the columns of `docs` with
    the remaining lines in the text column, plus `n_lines` (before dropping) and `n_dropped`
    (columns of those names are replaced).

    A null text counts as one empty line. Rows without an id stay as they are and lend no
    lines to the count. Rows that repeat an id count as one document.

    The shuffles that find shared lines carry hashes and positions only, and a line that a
    large part of all documents holds is counted with partial aggregates.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.split(text, "\n")
    version = F.xxhash64(text)
    keyed = (
        docs.where(F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("_id"), version.alias("_version"),
                F.posexplode(lines).alias("_pos", "_line"))
        .select("_id", "_version", "_pos", line_key(F.col("_line")).alias("_key"))
        .where(F.char_length("_key") >= min_chars)
        # Two hashes with different seeds: 128 bits tell any two lines apart.
        .select("_id", "_version", "_pos", F.xxhash64("_key").alias("_h1"),
                F.xxhash64(F.lit(1), "_key").alias("_h2"))
    )
    # Read back from a table, the shared lines are dealt anew for the join. Only then can Spark
    # split the copies of one very common line among tasks.
    shared_at = new_run_dir(docs.sparkSession, "shared-lines")
    keyed.groupBy("_h1", "_h2").agg(
        F.count_distinct("_id").alias("_documents"), F.min("_id").alias("_keeper")
    ).where(F.col("_documents") >= min_documents).drop("_documents").write.parquet(shared_at)
    shared = docs.sparkSession.read.parquet(shared_at)
    dropped = (
        keyed.join(shared, ["_h1", "_h2"]).where(F.col("_id") != F.col("_keeper"))
        .groupBy("_id", "_version").agg(F.array_sort(F.collect_set("_pos")).alias("_dropped"))
    )
    marked = docs.withColumn("_version", version).join(
        dropped.withColumnsRenamed({"_id": "_did", "_version": "_dversion"}),
        (F.col(id_col) == F.col("_did")) & (F.col("_version") == F.col("_dversion")), "left")
    kept = F.when(F.col("_dropped").isNull(), F.col(text_col)).otherwise(
        F.array_join(_without(lines, F.col("_dropped")), "\n"))
    return marked.withColumns({
        "n_lines": (F.char_length(text) - F.char_length(F.replace(text, F.lit("\n"))) + 1).cast("long"),
        "n_dropped": F.coalesce(F.size("_dropped"), F.lit(0)).cast("long"),
        text_col: kept,
    }).select(*[c for c in docs.columns if c not in ("n_lines", "n_dropped")], "n_lines", "n_dropped")
