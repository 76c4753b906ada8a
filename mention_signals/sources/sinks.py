"""Writing tables: appends for raw loads, full replacement for derived tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """Shared folder for written intermediate tables and stream state.

    Uses the cluster's checkpoint folder (`spark.checkpoint.dir`). Only a local
    session without one gets a fresh private folder, which is also registered as
    its checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="mention-signals-"))
        else:
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        current = sc.getCheckpointDir()
    return current


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the work folder for one run of one job."""
    return os.path.join(work_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet table; a rerun appends the same rows again."""
    df.write.mode("append").parquet(path)


def replace_table(df: DataFrame, path: str) -> None:
    """Replace a Parquet table in full with the rows of `df`."""
    df.write.mode("overwrite").parquet(path)


def replace_load(df: DataFrame, path: str, load_time: str) -> DataFrame:
    """Write the rows of one load to their own folder of the table at `path`, and read them back.

    Other loads stay as they are. A rerun with the same load time replaces its rows, so a load
    that stopped half-way leaves nothing behind once it is repeated.
    """
    folder = f"{path.rstrip('/')}/load={load_time.replace(':', '-').replace(' ', 'T')}"
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _current_version(spark: SparkSession, path: str) -> tuple[int, str]:
    """Number and folder of the newest complete version; (0, path) while there is none."""
    fs, root = _filesystem(spark, path)
    best = (0, path)
    for status in fs.listStatus(root) if fs.exists(root) else ():
        folder = status.getPath()
        number = folder.getName().removeprefix("version-").split("-")[0]
        if number.isdigit() and fs.exists(_filesystem(spark, f"{folder}/_SUCCESS")[1]):
            best = max(best, (int(number), str(folder)))
    return best


def read_version(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of the table at `path`, or the plain table there."""
    return spark.read.parquet(_current_version(spark, path)[1])


def write_version(df: DataFrame, path: str) -> str:
    """Write `df` as the next version of the table at `path`, and return its folder.

    A version counts once its write has finished, so a stop at any point leaves the one
    before it in place. Older versions stay; whoever runs the job may delete them.
    """
    number = _current_version(df.sparkSession, path)[0] + 1
    folder = f"{path.rstrip('/')}/version-{number:06d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("error").parquet(folder)
    return folder


def overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Overwrite only the partitions of `path` that occur in `df`; others stay as they are."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )
