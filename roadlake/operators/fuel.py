"""Fuel price feed operators.

The ``stations`` table holds one row per station per daily snapshot, with a
nested array of prices. Flattening is an ``explode`` on the executors; the
newest snapshot is resolved as one scalar (the only value brought to the
driver) so that its filter reaches the Parquet scan.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlake.functions.prices import (
    PRICE_PATTERN,
    department_from_postcode,
    has_valid_postcode,
    is_price,
    parse_price,
    parse_update_time,
    price_text,
)
from roadlake.session import ship_package


class NoSnapshotError(RuntimeError):
    """Raised when the station feed holds no snapshot at all."""


def newest_snapshot(stations: DataFrame) -> str:
    """Greatest snapshot value (text order; yyyy-MM-dd dates sort correctly).

    Only the ``snapshot`` column is read and aggregated; one value returns.
    """
    row = stations.agg(F.max("snapshot").alias("s")).first()
    if row is None or row["s"] is None:
        raise NoSnapshotError("the station feed has no snapshot")
    return row["s"]


def latest_snapshot(stations: DataFrame) -> DataFrame:
    """One row: the newest snapshot and its number of station rows."""
    snap = newest_snapshot(stations)
    return (stations.where(F.col("snapshot") == snap)
            .groupBy("snapshot").agg(F.count(F.lit(1)).alias("stations")))


def price_entries(stations: DataFrame) -> DataFrame:
    """One row per price entry of every station row (repeats kept)."""
    return stations.select(
        "snapshot", "pdv_id", "cp",
        F.explode("prix").alias("p"),
    ).select("snapshot", "pdv_id", "cp",
             F.col("p.nom").alias("fuel"), F.col("p.valeur").alias("valeur"),
             F.col("p.maj").alias("maj"))


def fuel_price_quotes(stations: DataFrame) -> DataFrame:
    """Usable price quotes: valid postcode and a plain decimal price."""
    entries = price_entries(stations.where(has_valid_postcode("cp")))
    return (entries.where(is_price("valeur"))
            .select("snapshot", "pdv_id",
                    department_from_postcode("cp").alias("department"),
                    "fuel",
                    price_text("valeur").cast("double").alias("price"),
                    parse_update_time("maj").alias("updated_at")))


def snapshot_quotes(stations: DataFrame, snapshot: str | None = None) -> DataFrame:
    """Quotes of one snapshot (the newest when not given)."""
    snap = snapshot or newest_snapshot(stations)
    return fuel_price_quotes(stations.where(F.col("snapshot") == snap))


def mean_price_inputs(entries: DataFrame, strict: bool = True) -> DataFrame:
    """(department, price) rows that the department mean averages.

    ``entries`` has one row per price entry with ``cp`` and ``valeur``.
    Postcodes shorter than two characters are dropped; an entry with a null
    or blank price gives no quote; any other price must be a plain decimal
    number: strict mode fails the job otherwise, lenient mode skips it.
    """
    present = entries.where(has_valid_postcode("cp") & (F.length(price_text("valeur")) > 0))
    prices = present.select(department_from_postcode("cp").alias("department"),
                            parse_price("valeur", strict=strict).alias("price"))
    return prices if strict else prices.where(F.col("price").isNotNull())


def department_means(prices: DataFrame) -> DataFrame:
    return prices.groupBy("department").agg(F.avg("price").alias("avg_fuel_price"))


def format_fuel_prices(stations: DataFrame, strict: bool = True,
                       snapshot: str | None = None) -> DataFrame:
    """Mean price per department over the newest snapshot, all fuels mixed."""
    snap = snapshot or newest_snapshot(stations)
    entries = price_entries(stations.where(F.col("snapshot") == snap))
    return department_means(mean_price_inputs(entries, strict))


def fuel_price_by_kind(quotes: DataFrame) -> DataFrame:
    """Per (department, fuel): quotes, mean, lowest and highest price."""
    return quotes.groupBy("department", "fuel").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.avg("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"))


def fuel_price_daily_trend(quotes: DataFrame) -> DataFrame:
    """Mean price per (snapshot, department) and the change since the previous one.

    The window runs over the aggregated rows (a handful of snapshots per
    department), never over raw quotes.
    """
    daily = quotes.groupBy("snapshot", "department").agg(
        F.count(F.lit(1)).alias("quotes"), F.avg("price").alias("avg_price"))
    w = Window.partitionBy("department").orderBy("snapshot")
    return daily.withColumn("change", F.col("avg_price") - F.lag("avg_price").over(w))


def station_snapshot_prices(quotes: DataFrame) -> DataFrame:
    """Price per (pdv_id, fuel, snapshot): mean of its quotes, so repeats change nothing."""
    exact = F.avg(F.col("price").cast("decimal(18,6)")).cast("double")
    return quotes.groupBy("pdv_id", "fuel", "snapshot").agg(exact.alias("price"))


def station_price_changes(quotes: DataFrame) -> DataFrame:
    """Move of each station-fuel price since its previous priced snapshot."""
    p = station_snapshot_prices(quotes)
    w = Window.partitionBy("pdv_id", "fuel").orderBy("snapshot")
    return (p.select("pdv_id", "fuel", "snapshot", "price",
                     F.lag("snapshot").over(w).alias("previous_snapshot"),
                     F.lag("price").over(w).alias("previous_price"))
            .where(F.col("previous_snapshot").isNotNull())
            .select("pdv_id", "fuel", "snapshot", "previous_snapshot", "previous_price",
                    "price", (F.col("price") - F.col("previous_price")).alias("change")))


def price_versions(prices: DataFrame) -> DataFrame:
    """Type-2 history from (pdv_id, fuel, snapshot, price) rows.

    A version starts at a station-fuel's first priced snapshot and wherever
    the price differs from the previous priced snapshot's; it ends where the
    next version starts.
    """
    w = Window.partitionBy("pdv_id", "fuel").orderBy("snapshot")
    starts = (prices.withColumn("prev", F.lag("price").over(w))
              .where(F.col("prev").isNull() | (F.col("prev") != F.col("price"))))
    return (starts.select("pdv_id", "fuel", F.col("snapshot").alias("valid_from"),
                          F.lead("snapshot").over(w).alias("valid_to"), "price")
            .withColumn("is_current", F.col("valid_to").isNull()))


def station_price_history_scd2(quotes: DataFrame) -> DataFrame:
    return price_versions(station_snapshot_prices(quotes))


def fuel_price_quarantine(stations: DataFrame) -> DataFrame:
    """Price entries that are not a plausible price, with the first failed check."""
    e = price_entries(stations)
    t = price_text("valeur")
    value = F.when(t.rlike(PRICE_PATTERN), t.cast("double"))
    reason = (F.when(~has_valid_postcode("cp"), "postcode")
              .when(F.coalesce(F.length(t) == 0, F.lit(True)), "missing")
              .when(~t.rlike(PRICE_PATTERN), "unparsable")
              .when(value <= 0, "non_positive")
              .when(value > 10, "too_high"))
    return (e.select("snapshot", "pdv_id", "fuel", "valeur", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def cheapest_stations_top_k(quotes: DataFrame, fuel: str = "Gazole", k: int = 5) -> DataFrame:
    """The k cheapest stations per department for one fuel.

    ``row_number() <= k`` is planned as a window group limit, so each task
    keeps only k rows per department before the shuffle.
    """
    best = (quotes.where((F.col("fuel") == fuel) & (F.col("price") > 0))
            .groupBy("department", "pdv_id").agg(F.min("price").alias("price")))
    w = Window.partitionBy("department").orderBy("price", "pdv_id")
    return (best.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("department", F.col("rank").cast("int").alias("rank"), "pdv_id", "price"))


def station_coverage_gaps(stations: DataFrame) -> DataFrame:
    """(pdv_id, snapshot) pairs missing between a station's first and last snapshot.

    The snapshot list is tiny (one per day) and is numbered once; each
    station is reduced to its set of snapshot numbers, and the gaps come
    from the numbers between its first and last one, so no station x
    snapshot grid is materialised beyond each station's own span.
    """
    snaps = stations.select("snapshot").distinct()
    numbered = snaps.withColumn("n", F.row_number().over(Window.orderBy("snapshot")))
    seen = (stations.select("pdv_id", "snapshot").distinct()
            .join(numbered, "snapshot"))
    span = seen.groupBy("pdv_id").agg(F.min("n").alias("lo"), F.max("n").alias("hi"),
                                      F.collect_set("n").alias("have"))
    missing = (span.where(F.col("hi") - F.col("lo") > 1)
               .select("pdv_id", F.explode(F.array_except(F.sequence("lo", "hi"), "have")).alias("n")))
    return missing.join(numbered, "n").select("pdv_id", "snapshot")


#: Room for rounding when equal prices are compared with their mean (prices have three decimals).
_ROUNDING = 1e-9


def _trimmed_mean(group: pa.Table) -> pa.Table:
    """Trim one department's prices, each with its number of quotes ``c``, until a round removes nothing."""
    group = group.sort_by("price")
    price, count = group["price"].to_numpy(), group["c"].to_numpy()
    total, rounds = count.sum(), 0
    while True:
        mean = np.average(price, weights=count)
        spread = np.sqrt(np.average((price - mean) ** 2, weights=count))
        keep = np.abs(price - mean) <= 3 * spread + _ROUNDING
        if keep.all():
            break
        price, count, rounds = price[keep], count[keep], rounds + 1
    return pa.table({"department": group["department"][:1], "price": [mean], "kept": [count.sum()],
                     "removed": [total - count.sum()], "rounds": pa.array([rounds], pa.int32())})


def robust_department_price(quotes: DataFrame) -> DataFrame:
    """Mean price per department after iterated 3-sigma trimming.

    Each round keeps the prices p with |p - m| <= 3 s, where m and s are the
    mean and population standard deviation of the prices still kept. Larger
    feeds have longer tails and need more rounds, so the rounds are no jobs of
    their own: quotes are counted per department and price, and each
    department's distinct prices (in thousandths of a euro, a few thousand
    however many quotes there are) are trimmed in one go.
    """
    ship_package(quotes.sparkSession)
    return (quotes.where("department is not null and price is not null")
            .groupBy("department", "price").agg(F.count(F.lit(1)).alias("c"))
            .groupBy("department").applyInArrow(
                _trimmed_mean, "department string, price double, kept long, removed long, rounds int"))


def fuel_price_forecast(trend: DataFrame) -> DataFrame:
    """Next-day mean price per department from an ordinary least-squares line.

    Uses the closed form b = cov(x, y) / var(x), a = mean(y) - b mean(x), all
    from one aggregation per department (population moments).
    """
    x = F.datediff(F.try_to_date("snapshot", "yyyy-MM-dd"), F.lit("1970-01-01").cast("date"))
    # Days are counted from each department's first date: the slope and the
    # forecast do not change, and the moments are computed on small numbers.
    pts = trend.select("department", "snapshot", x.cast("double").alias("x"),
                       F.col("avg_price").alias("y")).where(F.col("x").isNotNull())
    pts = pts.withColumn("x", F.col("x") - F.min("x").over(Window.partitionBy("department")))
    fit = pts.groupBy("department").agg(
        F.covar_pop("x", "y").alias("cxy"), F.var_pop("x").alias("vx"),
        F.avg("x").alias("mx"), F.avg("y").alias("my"),
        F.countDistinct("x").alias("dates"),
        F.max_by("x", "snapshot").alias("last_x"), F.max("snapshot").alias("last_snapshot"))
    b = F.col("cxy") / F.col("vx")
    # a + b (x + 1) written around the means, which avoids the cancellation of a
    # large intercept (x counts days since 1970).
    forecast = F.col("my") + b * (F.col("last_x") + 1 - F.col("mx"))
    return (fit.where(F.col("dates") >= 2)
            .select("department", b.alias("slope_per_day"), "last_snapshot", forecast.alias("forecast")))


def fuel_price_quantiles_approx(quotes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile per department with bounded rank error.

    ``percentile_approx`` keeps a mergeable sketch per group, so hot
    departments are summarised map-side; its rank error is 1/accuracy.
    """
    return quotes.groupBy("department").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.percentile_approx("price", 0.5, accuracy).alias("p50"),
        F.percentile_approx("price", 0.9, accuracy).alias("p90"))


def stations_distinct_approx(stations: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct stations per department (HyperLogLog++ sketch)."""
    return (stations.where(has_valid_postcode("cp"))
            .groupBy(department_from_postcode("cp").alias("department"))
            .agg(F.approx_count_distinct("pdv_id", rsd).cast("double").alias("stations")))
