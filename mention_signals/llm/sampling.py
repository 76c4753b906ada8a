"""Training splits, and the first rows of each group in a fixed order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Sections that a group is ranked in before its best rows meet.
SECTIONS = 64


def fold(id_col: str, folds: int) -> Column:
    """A fixed fold number per id: the checksum of the id's text, modulo `folds`."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def first_rows(rows: DataFrame, group_col: str, order: list[Column], k: int) -> DataFrame:
    """The first `k` rows of each group in the given order, numbered from 1 in `rank`.

    Every group is ranked in sections first, each by its own task, so that one task later sees
    no more than `k` rows of each section, however large the group is.
    """
    rank = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    section = F.pmod(F.xxhash64(*rows.columns), F.lit(SECTIONS))
    return (rows.withColumn("_section", section).withColumn("rank", rank(group_col, "_section"))
            .where(F.col("rank") <= k).drop("_section").withColumn("rank", rank(group_col)).where(F.col("rank") <= k))


def smallest_hash_rows(rows: DataFrame, id_col: str, group_col: str, per_group: int) -> DataFrame:
    """At most `per_group` ids of each group, chosen by the hash of the id.

    The choice does not depend on partitioning, so a rerun picks the same rows. Only ids
    and groups are ranked; `rows` needs no other column.
    """
    return first_rows(rows.select(id_col, group_col).distinct(), group_col,
                      [F.xxhash64(id_col), F.col(id_col)], per_group).drop("rank")


def agreed_labels(docs: DataFrame, labels: DataFrame, id_col: str, label_col: str) -> DataFrame:
    """`_id` and `label` (0 or 1) of the labelled rows of `docs`.

    Ids with both labels, or only with labels other than 0 and 1, are left out.
    """
    return (
        labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("label"))
        .where(F.col("_id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("_id").agg(F.min("label").alias("label"), F.max("label").alias("_high"))
        .where(F.col("label") == F.col("_high")).drop("_high")
        .join(docs.select(F.col(id_col).alias("_id")), "_id", "left_semi")
    )
