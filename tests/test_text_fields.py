"""Malformed ticker arrays and numbers, long ticker chains, and window frames; rows made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mention_signals.functions import parse_ticker_array
from mention_signals.functions.text import number_text_to_long, number_text_value
from mention_signals.functions.times import epoch_text_to_timestamp
from mention_signals.operators.graph import connected_components
from mention_signals.plans import analytics

ARRAYS = {
    '["AAA"]': ["AAA"], ' ["A", null, "A"] ': ["A", None, "A"], "[]": [], "['AAA']": None, '["AAA"] junk': None,
    '["AAA"]]': None, "[NaN]": None, '["AAA"': None, '{"a": 1}': None, '["A"],["B"]': None, "": None, '"AAA"': None,
}


def test_only_one_whole_json_array_gives_mentions(spark):
    rows = spark.createDataFrame([(text,) for text in ARRAYS], "text string")
    got = {r.text: r.found for r in rows.select("text", parse_ticker_array(F.col("text")).alias("found")).collect()}
    assert got == ARRAYS


def test_only_decimal_text_is_a_number(spark):
    texts = {"12": 12, " 12.7 ": 12, "-3": -3, "1e3": 1000, ".5": 0, "12d": 0, "0x1p3": 0, "12f": 0, "NaN": 0, "": 0,
             "1e400": 0, "Infinity": 0, "1_000": 0}
    rows = spark.createDataFrame([(text,) for text in texts], "text string").select(
        "text", number_text_to_long(F.col("text")).alias("n"), number_text_value(F.col("text")).alias("x"),
        epoch_text_to_timestamp(F.col("text")).alias("t")).collect()
    assert {r.text: r.n for r in rows} == texts
    assert {r.text for r in rows if r.x is None} >= {"12d", "0x1p3", "12f"}
    assert all(r.t is None for r in rows if r.text in ("12d", "0x1p3"))


def test_a_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(f"T{i:04d}", f"T{i + 1:04d}") for i in range(400)] + [("X", "Y"), ("Z", "Z")],
                                  "src string, dst string")
    labels = {r.node: r.label for r in connected_components(links).collect()}
    assert len(labels) == 404
    assert {labels[f"T{i:04d}"] for i in range(401)} == {"T0000"}
    assert (labels["Y"], labels["Z"]) == ("X", "Z")


@pytest.mark.parametrize("job", [analytics.weekend_mentions_next_session, analytics.mention_streaks])
def test_no_frame_is_recomputed_for_each_row(spark, sf_small, job):
    plan = job(spark, sf_small)._jdf.queryExecution().executedPlan().toString().lower()
    assert "unboundedfollowing" not in plan
