"""Alerts per city and minute, and the reports that are sums of them.

A city's alerts of one UTC minute are one row, apart by whether they reached
the topic late. Every window, hour and day is a sum of such rows, and alerts
of one minute always belong to the same burst, so no report reads single
alerts again. Cities are counted as they are written first: their Unicode form
is then normalised once per spelling and minute, not for every alert.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlake.functions.text import city_key
from roadlake.streaming.alerts import LATE_AFTER_SECONDS, chained_sessions, delay_seconds

LEVELS = range(1, 6)
COUNTS = ("alerts", *(f"severity_{i}" for i in LEVELS))
MINUTES = ("city_key string, minute timestamp, late boolean, alerts long, "
           + "".join(f"severity_{i} long, " for i in LEVELS)
           + "first_time timestamp, last_time timestamp, "
             "latest struct<event_time: timestamp, partition: int, offset: long, alert: string, severity: int>")


def per_minute(alerts: DataFrame, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Rows of ``MINUTES`` from deduplicated alerts; those without a city are left out."""
    late = delay_seconds(F.col("broker_time"), F.col("event_time")) > late_after
    spelled = alerts.groupBy("city", F.date_trunc("minute", "event_time").alias("minute"), late.alias("late")).agg(
        F.count(F.lit(1)).alias("alerts"), *(F.count(F.when(F.col("severity") == i, 1)).alias(f"severity_{i}") for i in LEVELS),
        F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time"),
        F.max(F.struct("event_time", "partition", "offset", "alert", "severity")).alias("latest"))
    return (spelled.withColumn("city_key", city_key("city")).where(F.col("city_key").isNotNull())
            .groupBy("city_key", "minute", "late").agg(
                *(F.sum(c).alias(c) for c in COUNTS), F.min("first_time").alias("first_time"),
                F.max("last_time").alias("last_time"), F.max("latest").alias("latest")))


def on_time(minutes: DataFrame) -> DataFrame:
    return minutes.where(~F.col("late"))


def _mean_severity() -> Column:
    known = sum((F.col(f"severity_{i}") for i in LEVELS), F.lit(0))
    return F.try_divide(sum((i * F.col(f"severity_{i}") for i in LEVELS), F.lit(0)).cast("double"), known)


def _max_severity() -> Column:
    return F.greatest(*(F.when(F.col(f"severity_{i}") > 0, i) for i in LEVELS))


def _windows(minutes: DataFrame, width: str, slide: str | None = None) -> DataFrame:
    return (minutes.groupBy("city_key", F.window("minute", width, slide).alias("w"))
            .agg(*(F.sum(c).alias(c) for c in COUNTS))
            .select("city_key", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "alerts", _mean_severity().alias("avg_severity"), _max_severity().alias("max_severity")))


def tumbling_counts(minutes: DataFrame, width: str = "5 minutes") -> DataFrame:
    """On-time alerts per city and window of whole minutes."""
    return _windows(on_time(minutes), width)


def sliding_severity(minutes: DataFrame, width: str = "15 minutes", slide: str = "5 minutes") -> DataFrame:
    """Mean severity of on-time alerts per city over overlapping windows."""
    return _windows(on_time(minutes), width, slide).drop("max_severity")


def sessions(minutes: DataFrame, gap_minutes: int = 10) -> DataFrame:
    """Bursts of on-time alerts per city, apart by more than ``gap_minutes`` (at least 1) of quiet."""
    return chained_sessions(on_time(minutes).select(
        "city_key", F.col("first_time").alias("s"), F.col("last_time").alias("e"), F.col("alerts").alias("n"),
        _max_severity().alias("m")), gap_minutes)


def latest_per_city(minutes: DataFrame) -> DataFrame:
    """Each city's most recent alert (greatest event_time, then partition, offset), late ones included."""
    return (minutes.groupBy("city_key").agg(F.max("latest").alias("k"))
            .select("city_key", "k.event_time", "k.alert", "k.severity", "k.partition", "k.offset"))


def rate_anomalies(minutes: DataFrame, history_minutes: int = 60, min_alerts: int = 3, sigmas: float = 3.0) -> DataFrame:
    """Minutes where a city's on-time count exceeds mean + 3 sd of its previous hour; missing minutes count as zero."""
    counts = on_time(minutes).select("city_key", F.floor(F.unix_seconds("minute") / 60).cast("long").alias("m"),
                                     F.col("alerts").alias("c"))
    w = Window.partitionBy("city_key").orderBy("m").rangeBetween(-history_minutes, -1)
    mean = F.coalesce(F.sum("c").over(w), F.lit(0)) / float(history_minutes)
    square = F.coalesce(F.sum(F.col("c") * F.col("c")).over(w), F.lit(0)) / float(history_minutes)
    stats = (counts.select("city_key", "m", "c", mean.alias("baseline_mean"), square.alias("square"))
             .withColumn("baseline_std", F.sqrt(F.greatest(F.lit(0.0), F.col("square") - F.col("baseline_mean") ** 2))))
    return (stats.where((F.col("c") >= min_alerts) & (F.col("c") > F.col("baseline_mean") + sigmas * F.col("baseline_std")))
            .select("city_key", F.timestamp_seconds(F.col("m") * 60).alias("minute_start"),
                    F.col("c").alias("alerts"), "baseline_mean", "baseline_std"))


def daily_summary(minutes: DataFrame) -> DataFrame:
    """Alerts per day and city by severity, late ones included; ``other`` has no severity from 1 to 5."""
    levels = [f"severity_{i}" for i in LEVELS]
    return (minutes.groupBy(F.to_date("minute").alias("day"), "city_key").agg(*(F.sum(c).alias(c) for c in COUNTS))
            .select("day", "city_key", *levels, (F.col("alerts") - sum(F.col(c) for c in levels)).alias("other"),
                    F.col("alerts").alias("total")))


def heavy_hitters(minutes: DataFrame, share: float = 0.1) -> DataFrame:
    """Cities above ``share`` of an hour's alerts, late ones included (exact counts)."""
    counts = minutes.groupBy(F.date_trunc("hour", "minute").alias("hour_start"), "city_key").agg(
        F.sum("alerts").alias("alerts_estimate"))
    hours = counts.groupBy("hour_start").agg(F.sum("alerts_estimate").alias("n"))
    return (counts.join(hours, "hour_start").where(F.col("alerts_estimate") > share * F.col("n"))
            .select("hour_start", "city_key", "alerts_estimate"))
