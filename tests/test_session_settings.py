"""Results do not depend on the session time zone or on ANSI arithmetic."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from mention_signals.plans import analytics, core
from tests.compare import assert_same_rows, spark_rows


def _epochs(df):
    """Timestamps as epoch seconds, so collected values do not depend on the zone."""
    cols = [
        F.unix_seconds(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampType)
        else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def _with_conf(spark, key, value, fn):
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        return fn()
    finally:
        spark.conf.set(key, before)


def test_results_do_not_depend_on_session_time_zone(spark, sf_small):
    jobs = (core.daily_mentions, analytics.hourly_mention_velocity, analytics.late_arriving_posts)
    for job in jobs:
        utc = spark_rows(_epochs(job(spark, sf_small)))
        other = _with_conf(spark, "spark.sql.session.timeZone", "America/New_York",
                           lambda: spark_rows(_epochs(job(spark, sf_small))))
        assert_same_rows(utc, other)


def test_results_do_not_depend_on_ansi_mode(spark, sf_small):
    jobs = (core.lag_days, core.anomaly_days, analytics.mention_return_correlation,
            analytics.post_dump_reconciliation, analytics.ticker_comentions)
    for job in jobs:
        ansi = spark_rows(job(spark, sf_small))
        legacy = _with_conf(spark, "spark.sql.ansi.enabled", "false",
                            lambda: spark_rows(job(spark, sf_small)))
        assert_same_rows(ansi, legacy)
