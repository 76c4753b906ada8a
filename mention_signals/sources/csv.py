"""Landed CSV exports of forum posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mention_signals.schemas import POST_DUMP


def read_post_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed forum export with every column as text, fields taken by name.

    Type inference is off, so every column is read as text; the export's fields
    (the `POST_DUMP` schema) are then picked by header name, extra columns are
    ignored and missing ones come back NULL. Quoted fields keep commas, doubled
    quotes and newlines. A multi-line CSV file cannot be split, so land exports as
    many files.
    """
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("multiLine", True)
        .option("escape", '"')
        .option("quote", '"')
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    present = set(raw.columns)
    return raw.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast("string").alias(f.name)
            for f in POST_DUMP.fields
        ]
    )
