"""Honest tests of forecasts: models refitted as time passes, and ranges for measured accuracy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mention_signals.config import PREDICTIVE_MOVE_PCT
from mention_signals.operators.stats import MODEL_TERMS
from mention_signals.sources.sinks import work_dir

FEATURES = MODEL_TERMS[1:]
#: Ranges of forecasts that are ranked by separate tasks before their counts are added up.
RANKING_RANGES = 10_000


def _newton_sums(weights: dict[int, np.ndarray]):
    """What each quarter's model needs from some training rows: loss, slope and curvature."""
    def per_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {q: np.zeros(1 + len(w) + len(w) ** 2) for q, w in weights.items()}
        for rows in batches:
            x = np.column_stack([np.ones(len(rows)), rows[list(FEATURES)].to_numpy(float)])
            y, usable = rows["outcome"].to_numpy(float), rows["usable_from"].to_numpy()
            for q, w in weights.items():
                own = usable <= q
                xq, odds = x[own], x[own] @ w
                p = 1 / (1 + np.exp(-np.clip(odds, -700, 700)))
                loss = np.logaddexp(0, odds).sum() - odds @ y[own]
                sums[q] += np.concatenate([[loss], xq.T @ (p - y[own]), ((xq.T * (p * (1 - p))) @ xq).ravel()])
        yield pd.DataFrame([(q, i, v) for q, total in sums.items() for i, v in enumerate(total)], columns=["q", "i", "v"])
    return per_task


def fit_as_time_passes(rows: DataFrame, sizes: dict[int, int], reg: float = 0.01, most_rounds: int = 100) -> dict[int, np.ndarray]:
    """Weights of the move model for each quarter, from the rows usable by then.

    `rows` hold the features, `outcome` and `usable_from`, the first quarter number that may learn from
    a row; `sizes` the number of such rows by quarter. All quarters take their Newton steps from the same
    pass over the rows, and only sums reach the driver. A step that makes a quarter's loss worse is halved.
    """
    weights = {q: np.zeros(len(MODEL_TERMS)) for q in sizes}
    penalty = np.array([0.0] + [reg] * len(FEATURES))
    best: dict[int, tuple] = {}
    fitted: dict[int, np.ndarray] = {}
    for _ in range(most_rounds):
        open_ = {q: w for q, w in weights.items() if q not in fitted}
        if not open_:
            return fitted
        found = rows.mapInPandas(_newton_sums(open_), "q int, i int, v double").groupBy("q", "i").agg(
            F.sum("v").alias("v")).toPandas().sort_values(["q", "i"])
        for q, sums in found.groupby("q")["v"]:
            w, (loss, *rest) = weights[q], sums.to_numpy() / sizes[q]
            loss += penalty @ w ** 2 / 2
            if q in best and loss > best[q][0] + 1e-12 * abs(best[q][0]):
                weights[q] = (w + best[q][1]) / 2
                continue
            slope = np.array(rest[:len(w)]) + penalty * w
            curve = np.array(rest[len(w):]).reshape(len(w), -1) + np.diag(penalty)
            step = np.linalg.solve(curve + 1e-15 * np.eye(len(w)), slope)
            best[q], weights[q] = (loss, w), w - step
            if slope @ step < 1e-20:
                fitted[q] = w
    raise RuntimeError(f"the move model did not settle within {most_rounds} rounds")


def walk_forward_move_model(features: DataFrame, gap_days: int = 7) -> DataFrame:
    """How well the move model forecasts each quarter when it has learned from earlier days only.

    `features` come from `stats.move_features`. A quarter's model learns from rows dated more than
    `gap_days` before its first day, since a row's outcome is known only some days later. Quarters
    whose training rows lack one of the outcomes are left out.
    """
    spark = features.sparkSession
    work_dir(spark)
    quarter = lambda day: (F.year(day) * 4 + F.quarter(day)).cast("int")
    rows = features.where(F.col("outcome").isNotNull() & F.col("post_date").isNotNull()).select(
        *FEATURES, F.col("outcome").cast("int").alias("outcome"), quarter(F.col("post_date")).alias("q"),
        (quarter(F.date_add("post_date", gap_days)) + 1).alias("usable_from")).checkpoint()
    by_use = rows.groupBy("usable_from").agg(F.count(F.lit(1)).alias("n"), F.sum("outcome").alias("hits")).toPandas()
    tested = sorted(r.q for r in rows.select("q").distinct().collect())
    past = {q: by_use[by_use["usable_from"] <= q][["n", "hits"]].sum() for q in tested}
    sizes = {q: int(t["n"]) for q, t in past.items() if 0 < t["hits"] < t["n"]}
    weights = fit_as_time_passes(rows, sizes)
    models = spark.createDataFrame(
        [(q, sizes[q], float(past[q]["hits"] / past[q]["n"]), w.tolist()) for q, w in weights.items()],
        "q int, train_rows long, share double, w array<double>")
    odds = sum((F.col("w")[i] * F.col(c) for i, c in enumerate(FEATURES, 1)), F.col("w")[0])
    scored = rows.join(F.broadcast(models), "q").withColumn("p", 1 / (1 + F.exp(-odds)))
    error = lambda p: F.avg((F.col(p) - F.col("outcome")) ** 2)
    measured = scored.groupBy("q", "train_rows").agg(
        F.count(F.lit(1)).alias("test_rows"), F.sum("outcome").cast("long").alias("positives"),
        error("p").alias("brier"), error("share").alias("base_brier"))
    return measured.join(_ranking_quality(scored), "q").select(
        F.make_date(F.floor((F.col("q") - 1) / 4).cast("int"), (F.col("q") - 1) % 4 * 3 + 1, F.lit(1)).alias("quarter_start"),
        "train_rows", "test_rows", "positives", "auc", "brier", "base_brier")


def _ranking_quality(scored: DataFrame) -> DataFrame:
    """Per `q`, the share of (hit, miss) pairs in which the hit has the greater `p`; equal ones count half.

    Misses below each forecast are counted within ranges of forecasts first, then over the ranges.
    """
    up_to_here = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    tied = scored.groupBy("q", F.floor(F.col("p") * RANKING_RANGES).alias("range"), "p").agg(
        F.sum("outcome").alias("hits"), F.sum(1 - F.col("outcome")).alias("misses"))
    below = lambda w: F.coalesce(F.sum("misses").over(w), F.lit(0))
    ranges = tied.withColumn("below", below(up_to_here("q", "range").orderBy("p"))).groupBy("q", "range").agg(
        F.sum(F.col("hits") * (F.col("below") + F.col("misses") / 2)).alias("won"),
        F.sum("hits").alias("hits"), F.sum("misses").alias("misses"))
    return ranges.withColumn("below", below(up_to_here("q").orderBy("range"))).groupBy("q").agg(
        F.try_divide(F.sum(F.col("won") + F.col("hits") * F.col("below")),
                     F.sum("hits").cast("double") * F.sum("misses")).alias("auc"))


def _resampled(level_col: str, draws: int):
    """Spikes and hits of all blocks of a task in each draw, by level and for all levels."""
    # The number of times a block is drawn follows a Poisson distribution with mean 1.
    chances = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 16)]))

    def per_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for blocks in batches:
            for level, seed, spikes, hits in blocks.itertuples(index=False):
                times = np.searchsorted(chances, np.random.Generator(np.random.Philox(seed % 2 ** 64)).random(draws))
                total = sums.setdefault(level, np.zeros((2, draws), np.int64))
                total += times * np.array([[spikes], [hits]])
        for level, total in sums.items():
            yield pd.DataFrame({level_col: level, "draw": np.arange(draws), "spikes": total[0], "hits": total[1]})
    return per_task


def spike_accuracy_range(anomalies: DataFrame, draws: int = 4000) -> DataFrame:
    """Share of spikes followed by a large move, with a 95% range, per anomaly level and for `ALL`.

    Spikes of one ticker and month share their fate, so whole blocks of them are drawn. Each block
    draws its own numbers from a hash of ticker and month: one pass gives all draws, and the result
    does not depend on how rows are stored. Levels with fewer than ten blocks have no range.
    """
    spikes = anomalies.where(F.col("is_mention_spike") & F.col("return_3d_pct").isNotNull())
    month = F.trunc("post_date", "month")
    hit = F.count_if(F.abs("return_3d_pct") >= PREDICTIVE_MOVE_PCT)
    named = spikes.withColumn("anomaly_level", F.explode(F.array("anomaly_level", F.lit("ALL"))))
    blocks = named.groupBy("anomaly_level", F.xxhash64("ticker", month).alias("seed"), "ticker", month.alias("month")).agg(
        F.count(F.lit(1)).alias("spikes"), hit.alias("hits")).drop("ticker", "month")
    pct = F.col("hits") * 100.0 / F.col("spikes")
    drawn = blocks.mapInPandas(
        _resampled("anomaly_level", draws), "anomaly_level string, draw int, spikes long, hits long").groupBy(
        "anomaly_level", "draw").agg(F.sum("spikes").alias("spikes"), F.sum("hits").alias("hits")).where(
        "spikes > 0").groupBy("anomaly_level").agg(F.percentile(pct, [0.025, 0.975]).alias("ends"))
    wide = F.col("blocks") >= 10
    return blocks.groupBy("anomaly_level").agg(
        F.sum("spikes").alias("spikes"), F.sum("hits").alias("hits"), F.count(F.lit(1)).alias("blocks")).join(
        drawn, "anomaly_level").select(
        "anomaly_level", "spikes", "hits", pct.alias("accuracy_pct"), "blocks",
        F.when(wide, F.col("ends")[0]).alias("low_pct"), F.when(wide, F.col("ends")[1]).alias("high_pct"))


def _compare_fits(lags: int, least: int):
    """Fit one ticker's returns without and with its mentions."""
    def fit(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("price_date")
        r, m = days["return_pct"].to_numpy(float), np.log1p(days["mentions"].to_numpy(float))
        rows = np.arange(lags + 1, len(r))
        out = {"ticker": days["ticker"].iloc[0], "observations": len(rows), "r2_base": None, "r2_full": None,
               "mention_coefs": None, "f_stat": None}
        if len(rows) >= least:
            past = lambda x: np.column_stack([x[rows - k] for k in range(1, lags + 1)])
            y, base = r[rows], np.column_stack([np.ones(len(rows)), past(r)])
            full = np.column_stack([base, past(m)])
            # Columns of like size, so that the rank does not hang on the units.
            size = np.maximum(np.linalg.norm(full, axis=0), 1e-300)
            coefs, _, rank, _ = np.linalg.lstsq(full / size, y, rcond=1e-10)
            spread = ((y - y.mean()) ** 2).sum()
            if np.isfinite(full).all() and np.isfinite(y).all() and rank == full.shape[1] and spread > 0:
                left = lambda x: float(((y - x @ np.linalg.lstsq(x, y, rcond=None)[0]) ** 2).sum())
                s_base, s_full = left(base), left(full)
                out |= {"r2_base": 1 - s_base / spread, "r2_full": 1 - s_full / spread,
                        "mention_coefs": (coefs / size)[lags + 1:].tolist(),
                        "f_stat": (s_base - s_full) / lags / (s_full / (len(rows) - full.shape[1])) if s_full else None}
        return pd.DataFrame([out])
    return fit


def mention_forecast_test(returns: DataFrame, session_mentions: DataFrame, lags: int = 5, least: int = 30) -> DataFrame:
    """Whether a ticker's past mentions help forecast its return beyond what past returns tell.

    `returns` are close-to-close returns and `session_mentions` mentions rolled forward to the next
    session. One ticker's trading days are few, so each ticker is fitted in one piece.
    """
    days = returns.where(F.col("ticker").isNotNull()).join(
        session_mentions.select("ticker", F.col("session_date").alias("price_date"), "mentions"),
        ["ticker", "price_date"], "left").select(
        "ticker", "price_date", "return_pct", F.coalesce("mentions", F.lit(0)).alias("mentions"))
    return days.groupBy("ticker").applyInPandas(
        _compare_fits(lags, least), "ticker string, observations long, r2_base double, r2_full double, "
                                    "mention_coefs array<double>, f_stat double").where("observations > 0")
