"""A SparkSession configured the way the jobs expect when run standalone."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "mention-signals",
                  shuffle_partitions: int | None = None, checkpoint_dir: str | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create or get a session with UTC time, adaptive execution and no web UI.

    On a cluster leave `master` unset and size `shuffle_partitions` to the data
    (about 128-256 MB of shuffle data per partition); adaptive execution then
    coalesces small partitions and splits skewed ones at run time. `checkpoint_dir`
    must be a folder every executor can reach; iterative jobs, stream state and
    intermediate tables are written there.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
