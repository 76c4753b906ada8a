"""Scans of the stored Parquet tables with their explicit schemas."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mention_signals.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    """Location of table `name` under `base_dir`: a `<name>.parquet` file or folder."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one table with its declared schema, so types never depend on inference.

    Filters and column selections applied later are pushed into the Parquet scan.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))


def read_landed_bars(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Daily bars landed by the market-data feed, read with the feed's schema.

    `path` may hold one folder per ticker; all folders are read in one parallel scan
    (`recursiveFileLookup`), and the ticker comes from the rows themselves. CSV files
    need a header naming the schema's columns.
    """
    reader = spark.read.schema(TABLES["price_feed"]).option("recursiveFileLookup", True)
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.format(fmt).load(path)


def unreadable_bar_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed Parquet files that cannot be read in full: `ticker`, `file` and `error`.

    The ticker is the name of the file's folder. Tasks read the files one at a time; each
    holds the daily bars of one symbol, so it is small.
    """
    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in batches:
            errors = []
            for content in files["content"]:
                try:
                    pq.read_table(pa.BufferReader(content))
                    errors.append(None)
                except (pa.ArrowException, OSError) as error:
                    errors.append(str(error))
            yield files.assign(error=errors)[["file", "error"]]

    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.parquet").load(path)
        .select(F.col("_metadata.file_path").alias("file"), "content")
    )
    return files.mapInPandas(check, "file string, error string").where("error is not null").select(
        F.url_decode(F.element_at(F.split("file", "/"), -2)).alias("ticker"), "file", "error")


def read_sound_bars(spark: SparkSession, path: str, unreadable: DataFrame) -> DataFrame:
    """Landed bars without any row of the `unreadable` files, so one bad file stops no other."""
    bars = (
        spark.read.schema(TABLES["price_feed"]).option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.parquet").option("ignoreCorruptFiles", True).parquet(path)
    )
    return bars.withColumn("file", F.col("_metadata.file_path")).join(
        unreadable.select("file"), "file", "left_anti").drop("file")
