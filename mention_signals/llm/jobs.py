"""Corpus jobs of (spark, base_dir): each runs one operator over its whole stored table."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mention_signals.llm import (
    hidden_markov,
    language_id,
    line_dedup,
    nearest,
    packing,
    phrases,
    piece_encoding,
    quality,
    simhash,
    text_tree,
    token_counts,
    toxicity,
    vector_codes,
)
from mention_signals.llm.sampling import fold
from mention_signals.sources.sinks import work_dir
from mention_signals.sources.tables import table_path

WORD_BPE, PIECES = "word_bpe_49k.json", "piece_bpe_32k.model"


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer's path in `folder`, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 embeddings with the largest inner product for every twentieth embedding."""
    vectors = _table(spark, base_dir, "embeddings")
    return nearest.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def shared_line_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many lines each document loses because others hold them, and what remains."""
    kept = line_dedup.drop_shared_lines(_table(spark, base_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's fingerprint and the group of documents within two bits of each other."""
    return simhash.near_duplicate_groups(_table(spark, base_dir, "documents"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's language, learned from three quarters of the documents."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 4) == 2
    field = language_id.train(docs.where(~held_out))
    return language_id.identify_language(docs.select("doc_id", "text"), field).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's probability under a language model of nine tenths of the documents."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 10) == 0
    scores = hidden_markov.score_documents(docs, docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def packed_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in sequences of at most 4096 tokens."""
    return packing.pack_documents(_table(spark, base_dir, "documents"),
                                  tokenizer_file(WORD_BPE, tokenizer_dir), with_ids=False)


def document_pieces(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Each document's piece ids, and whether they decode to the document again."""
    path = tokenizer_file(PIECES, tokenizer_dir)
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    return piece_encoding.encode_and_check(docs, path)


def document_token_counts(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Each document's size in bytes and tokens, and whether it is over 2048 tokens."""
    return token_counts.count_tokens(_table(spark, base_dir, "documents"),
                                     tokenizer_file(WORD_BPE, tokenizer_dir))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's chance of being toxic, learned from two thirds of the labels."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 3) == 1
    classifier = toxicity.train(docs, _table(spark, base_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, classifier).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted")


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's fingerprint, that of an edited copy, and how alike they are."""
    return text_tree.compare_with_edits(_table(spark, base_dir, "documents"))


def compressed_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each embedding as a code of 16 bytes, with the error of the code and of its whole label."""
    vectors = _table(spark, base_dir, "embeddings").select("vec_id", "embedding", "label")
    codebooks = vector_codes.learn_codebooks(vectors)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    work_dir(spark)
    coded = vector_codes.encode_vectors(vectors, codebooks).checkpoint()
    labels = coded.groupBy(F.col("label").alias("of_label")).agg(F.try_sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def language_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words hold together best."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    return phrases.collocations(phrases.frequent_phrases(docs)).withColumnRenamed("group", "lang")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's chance of being worth keeping, learned from two thirds of the labels."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 3) == 1
    reader = quality.train(docs, _table(spark, base_dir, "labels").where(~held_out))
    return quality.score_quality(docs, reader).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted")
