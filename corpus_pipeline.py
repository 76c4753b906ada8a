"""Preparing a corpus for training: clean it, remove repeats, and pack what remains.

`run` applies the stages in order to the stored documents. Each stage works on everything
that the one before it kept, written out as Parquet in between. Documents without text are in no
language and go there. Further columns of the documents pass through all stages but the last, and of
rows that repeat an id, the near-duplicate stage keeps one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mention_signals.llm import language_id, line_dedup, packing, simhash, toxicity
from mention_signals.llm.jobs import WORD_BPE, tokenizer_file
from mention_signals.llm.sampling import fold
from mention_signals.sources.sinks import new_run_dir
from mention_signals.sources.tables import table_path

#: Texts less familiar than this are in no known language.
MIN_FAMILIAR = 0.5


def _apart(docs: DataFrame) -> DataFrame:
    """The documents under column names that no result of a stage has."""
    return docs.toDF(*(f"given_{name}" for name in docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    labels = spark.read.parquet(table_path(base_dir, "labels")).where(fold("doc_id", 3) != 1)
    given = _apart(docs)
    scored = toxicity.score_toxicity(given, toxicity.train(docs, labels), "given_doc_id", "given_text")
    return scored.where(F.col("predicted") == 0).select(*given.columns).toDF(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents written in the languages that the corpus names, mixed ones included.

    Texts without letters go, as do texts whose words are not built like those of any of these
    languages: other languages and gibberish.
    """
    field = language_id.train(docs.where(fold("doc_id", 4) != 2))
    given = _apart(docs)
    found = language_id.identify_language(given, field, "given_text")
    known = found.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("familiar") >= MIN_FAMILIAR))
    return known.select(*given.columns).toDF(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document holds; their length is updated."""
    given = _apart(docs)
    kept = line_dedup.drop_shared_lines(given, "given_doc_id", "given_text").select(*given.columns).toDF(*docs.columns)
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token sequences of at most 4096 ids, one row per piece of a document."""
    return packing.pack_documents(docs, tokenizer_file(WORD_BPE))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("shared lines", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The packed corpus made from the stored documents."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    for name, stage in STAGES:
        path = new_run_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
