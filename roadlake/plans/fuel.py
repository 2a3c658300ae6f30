"""Fuel price jobs over the ``stations`` snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.operators import fuel as ops
from roadlake.operators import nearest_station
from roadlake.plans.sql_parts import quotes_cte
from roadlake.session import use_utc
from roadlake.sources.tables import read_table


def _stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "stations")


def fuel_price_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable price quote of every snapshot."""
    return ops.fuel_price_quotes(_stations(spark, tables_dir))


def newest_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.snapshot_quotes(_stations(spark, tables_dir))


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest snapshot and its number of station rows."""
    return ops.latest_snapshot(_stations(spark, tables_dir))


LATEST_SNAPSHOT_SQL = """
SELECT snapshot, count(*) AS stations FROM stations
WHERE snapshot = (SELECT max(snapshot) FROM stations) GROUP BY snapshot
"""


def format_fuel_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price per department of the newest snapshot (strict parsing)."""
    return ops.format_fuel_prices(_stations(spark, tables_dir), strict=True)


FORMAT_FUEL_PRICES_SQL = """
WITH e AS (SELECT cp, unnest(prix) AS p FROM stations
           WHERE snapshot = (SELECT max(snapshot) FROM stations) AND length(cp) >= 2)
SELECT substring(cp, 1, 2) AS department, avg(CAST(trim(p.valeur) AS DOUBLE)) AS avg_fuel_price
FROM e WHERE length(trim(p.valeur)) > 0 GROUP BY 1
"""


def fuel_price_by_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, lowest and highest price per department and fuel, newest snapshot."""
    return ops.fuel_price_by_kind(newest_quotes(spark, tables_dir))


FUEL_PRICE_BY_KIND_SQL = f"""
WITH {quotes_cte()}
SELECT department, fuel, count(*) AS quotes, avg(price) AS avg_price,
       min(price) AS min_price, max(price) AS max_price
FROM q WHERE snapshot = (SELECT max(snapshot) FROM stations) GROUP BY 1, 2
"""


def fuel_price_daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price per snapshot and department and its change."""
    return ops.fuel_price_daily_trend(fuel_price_quotes(spark, tables_dir))


FUEL_PRICE_DAILY_TREND_SQL = f"""
WITH {quotes_cte()},
d AS (SELECT snapshot, department, count(*) AS quotes, avg(price) AS avg_price FROM q GROUP BY 1, 2)
SELECT snapshot, department, quotes, avg_price,
       avg_price - lag(avg_price) OVER (PARTITION BY department ORDER BY snapshot) AS change
FROM d
"""


def station_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price moves per station and fuel between priced snapshots."""
    return ops.station_price_changes(fuel_price_quotes(spark, tables_dir))


STATION_PRICE_CHANGES_SQL = f"""
WITH {quotes_cte()},
p AS (SELECT pdv_id, fuel, snapshot, avg(price) AS price FROM q GROUP BY 1, 2, 3),
l AS (SELECT *, lag(snapshot) OVER w AS previous_snapshot, lag(price) OVER w AS previous_price
      FROM p WINDOW w AS (PARTITION BY pdv_id, fuel ORDER BY snapshot))
SELECT pdv_id, fuel, snapshot, previous_snapshot, previous_price, price, price - previous_price AS change
FROM l WHERE previous_snapshot IS NOT NULL
"""


def station_price_history_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versioned price history per station and fuel."""
    return ops.station_price_history_scd2(fuel_price_quotes(spark, tables_dir))


STATION_PRICE_HISTORY_SCD2_SQL = f"""
WITH {quotes_cte()},
p AS (SELECT pdv_id, fuel, snapshot, avg(price) AS price FROM q GROUP BY 1, 2, 3),
s AS (SELECT *, lag(price) OVER (PARTITION BY pdv_id, fuel ORDER BY snapshot) AS prev FROM p),
v AS (SELECT * FROM s WHERE prev IS NULL OR prev <> price)
SELECT pdv_id, fuel, snapshot AS valid_from,
       lead(snapshot) OVER (PARTITION BY pdv_id, fuel ORDER BY snapshot) AS valid_to, price,
       lead(snapshot) OVER (PARTITION BY pdv_id, fuel ORDER BY snapshot) IS NULL AS is_current
FROM v
"""


def fuel_price_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price entries that cannot be used, with the reason."""
    return ops.fuel_price_quarantine(_stations(spark, tables_dir))


FUEL_PRICE_QUARANTINE_SQL = """
WITH e AS (SELECT snapshot, pdv_id, cp, unnest(prix) AS p FROM stations),
r AS (SELECT snapshot, pdv_id, p.nom AS fuel, p.valeur AS valeur,
        CASE WHEN cp IS NULL OR length(cp) < 2 THEN 'postcode'
             WHEN p.valeur IS NULL OR length(trim(p.valeur)) = 0 THEN 'missing'
             WHEN NOT regexp_full_match(trim(p.valeur), '[0-9]+(\\.[0-9]+)?') THEN 'unparsable'
             WHEN CAST(trim(p.valeur) AS DOUBLE) <= 0 THEN 'non_positive'
             WHEN CAST(trim(p.valeur) AS DOUBLE) > 10 THEN 'too_high' END AS reason
      FROM e)
SELECT * FROM r WHERE reason IS NOT NULL
"""


def cheapest_stations_top_k(spark: SparkSession, tables_dir: str, fuel: str = "Gazole",
                            k: int = 5) -> DataFrame:
    """The k cheapest stations per department for one fuel, newest snapshot."""
    return ops.cheapest_stations_top_k(newest_quotes(spark, tables_dir), fuel, k)


CHEAPEST_STATIONS_TOP_K_SQL = f"""
WITH {quotes_cte()},
b AS (SELECT department, pdv_id, min(price) AS price FROM q
      WHERE snapshot = (SELECT max(snapshot) FROM stations) AND fuel = 'Gazole' AND price > 0
      GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY department ORDER BY price, pdv_id) AS rank FROM b)
SELECT department, CAST(rank AS INTEGER) AS rank, pdv_id, price FROM r WHERE rank <= 5
"""


def station_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations missing from a snapshot between two they appear in."""
    return ops.station_coverage_gaps(_stations(spark, tables_dir))


STATION_COVERAGE_GAPS_SQL = """
WITH s AS (SELECT DISTINCT snapshot FROM stations),
p AS (SELECT pdv_id, min(snapshot) AS lo, max(snapshot) AS hi FROM stations GROUP BY pdv_id),
have AS (SELECT DISTINCT pdv_id, snapshot FROM stations)
SELECT p.pdv_id, s.snapshot FROM p JOIN s ON s.snapshot > p.lo AND s.snapshot < p.hi
WHERE NOT EXISTS (SELECT 1 FROM have h WHERE h.pdv_id = p.pdv_id AND h.snapshot = s.snapshot)
"""


def robust_department_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department mean after iterated three-sigma trimming, newest snapshot."""
    return ops.robust_department_price(newest_quotes(spark, tables_dir))


def fuel_price_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-day mean price per department from a least-squares trend."""
    return ops.fuel_price_forecast(
        ops.fuel_price_daily_trend(fuel_price_quotes(spark, tables_dir)))


FUEL_PRICE_FORECAST_SQL = f"""
WITH {quotes_cte()},
d AS (SELECT snapshot, department, avg(price) AS y,
             CAST(TRY_CAST(TRY_STRPTIME(snapshot, '%Y-%m-%d') AS DATE) - DATE '1970-01-01' AS DOUBLE) AS x
      FROM q GROUP BY 1, 2),
d0 AS (SELECT snapshot, department, y, x - min(x) OVER (PARTITION BY department) AS x FROM d WHERE x IS NOT NULL),
f AS (SELECT department, covar_pop(x, y) AS cxy, var_pop(x) AS vx, avg(x) AS mx, avg(y) AS my,
             count(DISTINCT x) AS dates, arg_max(x, snapshot) AS last_x, max(snapshot) AS last_snapshot
      FROM d0 GROUP BY 1)
SELECT department, cxy / vx AS slope_per_day, last_snapshot,
       my + cxy / vx * (last_x + 1 - mx) AS forecast
FROM f WHERE dates >= 2
"""


def fuel_price_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile per department, newest snapshot."""
    return ops.fuel_price_quantiles_approx(newest_quotes(spark, tables_dir))


def stations_distinct_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct stations per department over all snapshots."""
    return ops.stations_distinct_approx(_stations(spark, tables_dir))


CURRENT_PRICE_KEYS = ["pdv_id", "fuel"]


def merge_current_prices_job(spark: SparkSession, stations: DataFrame, snapshot: str,
                             table_path: str) -> None:
    """Merge one snapshot's quotes into the current-price table in place.

    The most recently updated quote wins (null update time is oldest), then
    the greater snapshot, then the greater price, so merging in any order or
    any number of times gives the same table.
    """
    from roadlake.operators import merge
    from roadlake.session import work_root

    work_root(spark)
    quotes = ops.snapshot_quotes(stations, snapshot).select(
        "pdv_id", "fuel", "price", "updated_at", "snapshot", "department")
    target = merge.read_if_exists(spark, table_path)
    order = [F.col("updated_at").isNotNull(), F.col("updated_at"), F.col("snapshot"), F.col("price")]
    merge.replace_table(merge.latest_wins(target, quotes, CURRENT_PRICE_KEYS, order), table_path)


def station_current_prices_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current price per station and fuel after merging every snapshot in turn."""
    from roadlake.session import new_run_dir

    stations = _stations(spark, tables_dir)
    table = f"{new_run_dir(spark, 'current-prices')}/current_prices"
    # One name per daily snapshot: the list grows with days, not with rows.
    snapshots = [r[0] for r in stations.select("snapshot").distinct().orderBy("snapshot").collect()]
    for snap in snapshots:
        merge_current_prices_job(spark, stations, snap, table)
    return spark.read.parquet(table)


STATION_CURRENT_PRICES_UPSERT_SQL = """
WITH e AS (SELECT snapshot, pdv_id, substring(cp, 1, 2) AS department, unnest(prix) AS p
           FROM stations WHERE length(cp) >= 2),
q AS (SELECT pdv_id, p.nom AS fuel, CAST(trim(p.valeur) AS DOUBLE) AS price, snapshot, department,
             coalesce(TRY_STRPTIME(p.maj, '%Y-%m-%d %H:%M:%S'), TRY_STRPTIME(p.maj, '%Y-%m-%dT%H:%M:%S')) AS updated_at
      FROM e WHERE regexp_full_match(trim(p.valeur), '[0-9]+(\\.[0-9]+)?')),
r AS (SELECT *, row_number() OVER (PARTITION BY pdv_id, fuel
        ORDER BY updated_at DESC NULLS LAST, snapshot DESC, price DESC) AS rn FROM q)
SELECT pdv_id, fuel, price, CAST(updated_at AS TIMESTAMP) AS updated_at, snapshot, department FROM r WHERE rn = 1
"""


def nearest_station_price(spark: SparkSession, tables_dir: str, fuel: str = "Gazole") -> DataFrame:
    """Every accident with its nearest station that sells ``fuel``, and that station's price."""
    accidents = read_table(spark, tables_dir, "caracteristiques")
    return nearest_station.nearest_station_price(nearest_station.accident_places(accidents),
                                                 nearest_station.station_offers(_stations(spark, tables_dir), fuel))


NEAREST_STATION_PRICE_SQL = """
WITH newest AS (SELECT DISTINCT pdv_id, cp, trim(latitude) AS lat, trim(longitude) AS lon, prix FROM stations
                WHERE snapshot = (SELECT max(snapshot) FROM stations)),
q AS (SELECT pdv_id, radians(CAST(lat AS DOUBLE) / 100000) AS lat, radians(CAST(lon AS DOUBLE) / 100000) AS lon, unnest(prix) AS p
      FROM newest WHERE length(cp) >= 2 AND regexp_full_match(lat, '[+-]?[0-9]+') AND regexp_full_match(lon, '[+-]?[0-9]+')),
s AS (SELECT pdv_id, lat, lon, min(CAST(trim(p.valeur) AS DOUBLE)) AS price FROM q
      WHERE p.nom = 'Gazole' AND regexp_full_match(trim(p.valeur), '[0-9]+([.][0-9]+)?') AND CAST(trim(p.valeur) AS DOUBLE) > 0
      GROUP BY ALL),
a AS (SELECT DISTINCT Num_Acc, radians(CAST(replace(trim(lat), ',', '.') AS DOUBLE)) AS lat,
             radians(CAST(replace(trim("long"), ',', '.') AS DOUBLE)) AS lon FROM caracteristiques
      WHERE regexp_full_match(trim(lat), '[+-]?[0-9]+([.,][0-9]+)?') AND regexp_full_match(trim("long"), '[+-]?[0-9]+([.,][0-9]+)?')),
d AS (SELECT Num_Acc, pdv_id, price, 2 * 6371 * asin(sqrt(least(1, sin((s.lat - a.lat) / 2) ** 2
             + cos(a.lat) * cos(s.lat) * sin((s.lon - a.lon) / 2) ** 2))) AS distance_km FROM a, s)
SELECT Num_Acc, pdv_id, distance_km, price FROM d
QUALIFY row_number() OVER (PARTITION BY Num_Acc ORDER BY round(distance_km, 7), pdv_id) = 1
"""
