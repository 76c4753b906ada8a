"""Loading landed price bars and forum exports: unreadable files and quarantined rows."""

from __future__ import annotations

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq

from mention_signals.plans import loading
from mention_signals.schemas import TABLES

LOAD_TIME = "2024-02-01 00:00:00"


def land(folder, ticker: str, closes: list[float]) -> None:
    (folder / ticker).mkdir(parents=True)
    n = len(closes)
    pq.write_table(pa.table({
        "ticker": [ticker] * n, "bar_date": [date(2024, 1, 2 + i) for i in range(n)],
        "open": [1.0] * n, "high": [9.0] * n, "low": [1.0] * n, "close": closes, "volume": [5] * n,
    }), folder / ticker / "bars.parquet")


def test_an_unreadable_file_is_reported_and_stops_no_other_ticker(spark, tmp_path):
    landed = tmp_path / "landed"
    for ticker, closes in {"AAA": [2.0, float("nan")], "BRK B": [3.0], "CCC": [4.0]}.items():
        land(landed, ticker, closes)
    # Deliberately damaged for the test: one file cut short, one that never was Parquet.
    whole = (landed / "BRK B" / "bars.parquet").read_bytes()
    (landed / "BRK B" / "bars.parquet").write_bytes(whole[:len(whole) // 2])
    (landed / "CCC" / "more.parquet").write_bytes(b"not a table")
    watchlist = spark.createDataFrame(
        [(t, date(2024, 1, 1), date(2024, 2, 1)) for t in ("AAA", "BRK B", "CCC", "DDD")],
        "ticker string, start_date date, end_date date")
    raw, set_aside = str(tmp_path / "raw"), str(tmp_path / "set_aside")
    report = loading.load_landed_bars(spark, str(landed), watchlist, raw, LOAD_TIME, set_aside)
    got = {r.ticker: (r.rows_read, r.rows_loaded, r.rows_failed, r.unreadable_files) for r in report.collect()}
    assert got == {"AAA": (2, 1, 1, 0), "BRK B": (0, 0, 0, 1), "CCC": (1, 1, 0, 1), "DDD": (0, 0, 0, 0)}
    assert sorted(r.ticker for r in spark.read.parquet(raw).collect()) == ["AAA", "AAA", "CCC"]
    assert [(r.ticker, r.reasons) for r in spark.read.parquet(set_aside).collect()] == [("AAA", ["bad_close"])]


def test_export_rows_without_a_time_are_set_aside(spark, tmp_path):
    columns = TABLES["post_dump"].fieldNames()
    rows = [{"id": "p1", "title": "$AAA up", "created_utc": "1704067200"},
            {"id": "p2", "title": "$AAA down", "created_utc": "soon"}]
    export = spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], TABLES["post_dump"])
    raw, set_aside = str(tmp_path / "raw"), str(tmp_path / "set_aside")
    report = loading.load_post_export(export, raw, LOAD_TIME, quarantine_path=set_aside)
    assert (report["rows_loaded"], report["rows_failed"]) == (2, 0)
    assert spark.read.parquet(raw).count() == 2
    assert [(r.post_id, r.reasons) for r in spark.read.parquet(set_aside).collect()] == [("p2", ["null_created_utc"])]
