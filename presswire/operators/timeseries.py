"""Trend fits, forecasts and spike alerts over daily counts.

Zero-filled series are never materialised as (key x every day) grids.
Least-squares fits over a fixed set of days need only the sums over the
days that have data, and a trailing-week baseline is built by letting each
non-zero count contribute to the ``days`` dates that follow it.  Both stay
proportional to the sparse input.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presswire.functions.timecols import utc_date


def _date(value: str | dt.date) -> Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def calendar(spark, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """One row per date from ``start`` to ``end`` inclusive."""
    return spark.range(1).select(F.explode(F.sequence(_date(start), _date(end))).alias("day"))


def visit_anomalies(fact: DataFrame, start: str | dt.date, end: str | dt.date,
                    k: float = 3.0) -> DataFrame:
    """Daily visit totals against a straight-line trend; flag |residual| > k·sd."""
    lo, hi = _date(start), _date(end)
    in_period = fact.filter(
        (F.col("published_at") >= lo.cast("timestamp"))
        & (F.col("published_at") < F.date_add(hi, 1).cast("timestamp"))
    )
    daily = in_period.groupBy(utc_date(F.col("published_at")).alias("day")).agg(
        F.sum("visits").alias("v")
    )
    days = calendar(fact.sparkSession, start, end).join(daily, "day", "left").select(
        "day",
        F.coalesce(F.col("v"), F.lit(0)).cast("bigint").alias("total_visits"),
        F.datediff("day", lo).cast("double").alias("t"),
    )
    fit = days.agg(
        F.regr_intercept("total_visits", "t").alias("a"), F.regr_slope("total_visits", "t").alias("b")
    )
    fitted = days.crossJoin(F.broadcast(fit)).select(
        "day", "total_visits", (F.col("a") + F.col("b") * F.col("t")).alias("fitted")
    ).withColumn("residual", F.col("total_visits") - F.col("fitted"))
    spread = fitted.agg(F.stddev_samp("residual").alias("sd"))
    return (
        fitted.crossJoin(F.broadcast(spread))
        .select(
            "day", "total_visits", "fitted", "residual",
            F.coalesce(F.abs(F.col("residual")) > F.lit(k) * F.col("sd"), F.lit(False)).alias("anomaly"),
        )
        .orderBy("day")
    )


def linear_forecast(counts: DataFrame, key: str, window_start: str | dt.date, history: int,
                    future_days: Sequence[int]) -> DataFrame:
    """Least-squares line through zero-filled daily counts, projected ahead.

    ``counts`` holds (key, day, n) for non-zero days inside the window of
    ``history`` days from ``window_start``; missing days count as zero.
    With t = 0..history-1 fixed, the fit needs only Σy and Σt·y.
    """
    m = float(history)
    st = m * (m - 1) / 2.0
    stt = (m - 1) * m * (2 * m - 1) / 6.0
    t = F.datediff("day", _date(window_start)).cast("double")
    sums = counts.groupBy(key).agg(
        F.sum(F.col("n").cast("double")).alias("sy"), F.sum(t * F.col("n")).alias("sty")
    )
    b = (F.lit(m) * F.col("sty") - F.lit(st) * F.col("sy")) / F.lit(m * stt - st * st)
    a = (F.col("sy") - b * F.lit(st)) / F.lit(m)
    ahead = F.array(*[F.lit(int(h)) for h in future_days])
    return sums.select(key, a.alias("a"), b.alias("b"), F.explode(ahead).alias("h")).select(
        key,
        F.date_add(_date(window_start), F.col("h")).alias("day"),
        (F.col("a") + F.col("b") * F.col("h").cast("double")).alias("forecast"),
    )


def spikes(counts: DataFrame, keys: Sequence[str], first_day: Column, days: int = 7,
           k: float = 3.0, min_count: int = 1) -> DataFrame:
    """Key-days whose count exceeds mean + k·sd of the previous ``days`` dates.

    ``counts`` holds (keys..., day, n) for non-zero days; ``first_day`` is
    the first date of the zero-filled range (days before it do not exist).
    Only days with ``n >= min_count`` and at least ``days`` earlier dates in
    the range are judged.  A zero count can never exceed a non-negative
    threshold, so only non-zero days are candidates.  The variance uses
    exact integer sums: (days·Σn² - (Σn)²) / (days·(days-1)).
    """
    # Each count reaches its own day and the ``days`` after it, so all are grouped once.
    shifted = counts.select(*keys, "n", "day", first_day.alias("__first"), F.explode(F.sequence(F.lit(0), F.lit(days))).alias("__h"))
    own, before = F.when(F.col("__h") == 0, F.col("n")), F.when(F.col("__h") > 0, F.col("n"))
    judged = shifted.groupBy(*keys, F.date_add("day", F.col("__h")).alias("day")).agg(
        F.max(own).alias("n"), F.sum(before).alias("__s"), F.sum(before * before).alias("__q"), F.max("__first").alias("__first")
    ).filter((F.col("n") >= min_count) & (F.col("day") >= F.date_add("__first", days)))
    d = float(days)
    s = F.coalesce(F.col("__s"), F.lit(0)).cast("double")
    q = F.coalesce(F.col("__q"), F.lit(0)).cast("double")
    mean = s / F.lit(d)
    var = (F.lit(d) * q - s * s) / F.lit(d * (d - 1))
    std = F.sqrt(F.greatest(var, F.lit(0.0)))
    return (
        judged.select(*keys, "day", "n", mean.alias("baseline_mean"), std.alias("baseline_std"))
        .filter(F.col("n") > F.col("baseline_mean") + F.lit(k) * F.col("baseline_std"))
    )
