"""Accident jobs over ``caracteristiques`` and ``vehicules``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlake.operators import accidents as ops
from roadlake.plans.sql_parts import TWO_WHEELER, department, format_accidents_cte, int_code
from roadlake.session import use_utc
from roadlake.sources.tables import read_table


def _inputs(spark: SparkSession, tables_dir: str):
    use_utc(spark)
    return read_table(spark, tables_dir, "caracteristiques"), read_table(spark, tables_dir, "vehicules")


def two_wheeler_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle rows of mopeds, scooters and motorcycles."""
    use_utc(spark)
    return ops.two_wheeler_vehicles(read_table(spark, tables_dir, "vehicules"))


TWO_WHEELER_VEHICLES_SQL = f"""
SELECT Num_Acc, id_vehicule, num_veh, {int_code('catv')} AS catv
FROM vehicules WHERE {int_code('catv')} IN {TWO_WHEELER}
"""


def format_accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The formatted table: one row per two-wheeler per matching accident row."""
    c, v = _inputs(spark, tables_dir)
    return ops.format_accidents(c, v)


FORMAT_ACCIDENTS_SQL = f"""
WITH {format_accidents_cte()}
SELECT Num_Acc, department, month, lighting, weather FROM fa
"""


def accidents_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-wheelers involved in accidents per department, mean weather code."""
    c, v = _inputs(spark, tables_dir)
    return ops.weighted_department_totals(ops.two_wheeler_pairs(c, v))


ACCIDENTS_BY_DEPARTMENT_SQL = f"""
WITH {format_accidents_cte()}
SELECT department, count(*) AS total_accidents, avg(weather) AS avg_weather_score
FROM fa GROUP BY department
"""


def orphan_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle rows whose accident number has no accident record."""
    c, v = _inputs(spark, tables_dir)
    return ops.orphan_vehicles(c, v)


ORPHAN_VEHICLES_SQL = """
SELECT Num_Acc, id_vehicule, num_veh, catv FROM vehicules v
WHERE NOT EXISTS (SELECT 1 FROM caracteristiques c WHERE c.Num_Acc = v.Num_Acc)
"""


def dedupe_accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accident rows with exact repeats removed."""
    c, _ = _inputs(spark, tables_dir)
    return ops.dedupe_exact(c)


DEDUPE_ACCIDENTS_SQL = """
SELECT DISTINCT Num_Acc, jour, mois, an, hrmn, lum, dep, com, agg, "int", atm, col, adr, lat, long
FROM caracteristiques
"""


def accidents_by_month_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents and two-wheelers per department and month."""
    c, v = _inputs(spark, tables_dir)
    return ops.accidents_by_month_department(c, v)


ACCIDENTS_BY_MONTH_DEPARTMENT_SQL = f"""
WITH {format_accidents_cte()},
a AS (SELECT {department('dep')} AS department, {int_code('mois')} AS month,
             count(DISTINCT Num_Acc) AS accidents
      FROM caracteristiques GROUP BY 1, 2),
t AS (SELECT department, month, count(*) AS two_wheelers FROM fa GROUP BY 1, 2)
SELECT a.department, a.month, a.accidents, coalesce(t.two_wheelers, 0) AS two_wheelers
FROM a LEFT JOIN t ON a.department = t.department AND a.month = t.month
WHERE a.department IS NOT NULL AND a.month IS NOT NULL
"""


def two_wheeler_share_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of vehicles in accidents that are two-wheelers, per department."""
    c, v = _inputs(spark, tables_dir)
    return ops.two_wheeler_share_by_department(c, v)


TWO_WHEELER_SHARE_BY_DEPARTMENT_SQL = f"""
WITH p AS (
  SELECT {department('c.dep')} AS department,
         coalesce({int_code('v.catv')} IN {TWO_WHEELER}, false) AS tw
  FROM vehicules v JOIN caracteristiques c ON v.Num_Acc = c.Num_Acc)
SELECT department, count(*) AS vehicles, count(*) FILTER (WHERE tw) AS two_wheelers,
       count(*) FILTER (WHERE tw) / count(*) AS share
FROM p WHERE department IS NOT NULL GROUP BY department
"""


def accident_conditions_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct accidents by lighting and weather with subtotals and total."""
    c, _ = _inputs(spark, tables_dir)
    return ops.accident_conditions_cube(c)


ACCIDENT_CONDITIONS_CUBE_SQL = f"""
SELECT lighting, weather, grouping(lighting) = 1 AS lighting_total,
       grouping(weather) = 1 AS weather_total, count(DISTINCT Num_Acc) AS accidents
FROM (SELECT Num_Acc, {int_code('lum')} AS lighting, {int_code('atm')} AS weather FROM caracteristiques)
GROUP BY CUBE (lighting, weather)
"""


def accident_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents and two-wheelers per hour of day."""
    c, v = _inputs(spark, tables_dir)
    return ops.accident_hour_profile(spark, c, v)


_HOUR = ("(CASE WHEN regexp_full_match(trim(hrmn), '[0-9]{1,2}:[0-9]{2}') "
         "AND CAST(split_part(trim(hrmn), ':', 1) AS INTEGER) BETWEEN 0 AND 23 "
         "AND CAST(split_part(trim(hrmn), ':', 2) AS INTEGER) BETWEEN 0 AND 59 "
         "THEN CAST(split_part(trim(hrmn), ':', 1) AS INTEGER) END)")

ACCIDENT_HOUR_PROFILE_SQL = f"""
WITH h AS (SELECT Num_Acc, {_HOUR} AS hour FROM caracteristiques),
a AS (SELECT hour, count(DISTINCT Num_Acc) AS accidents FROM h WHERE hour IS NOT NULL GROUP BY hour),
t AS (SELECT h.hour, count(*) AS two_wheelers FROM vehicules v JOIN h ON v.Num_Acc = h.Num_Acc
      WHERE h.hour IS NOT NULL AND {int_code('v.catv')} IN {TWO_WHEELER} GROUP BY h.hour)
SELECT CAST(r.hour AS INTEGER) AS hour, coalesce(a.accidents, 0) AS accidents,
       coalesce(t.two_wheelers, 0) AS two_wheelers
FROM range(24) r(hour) LEFT JOIN a ON a.hour = r.hour LEFT JOIN t ON t.hour = r.hour
"""


def vehicles_per_accident_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of vehicle rows per accident number."""
    c, v = _inputs(spark, tables_dir)
    return ops.vehicles_per_accident_histogram(c, v)


VEHICLES_PER_ACCIDENT_HISTOGRAM_SQL = """
WITH a AS (SELECT DISTINCT Num_Acc FROM caracteristiques),
n AS (SELECT a.Num_Acc, count(v.Num_Acc) AS n FROM a LEFT JOIN vehicules v ON v.Num_Acc = a.Num_Acc
      GROUP BY a.Num_Acc)
SELECT n AS vehicles, count(*) AS accidents FROM n GROUP BY n
"""


def department_rank_by_two_wheelers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departments ranked by two-wheelers with their national share."""
    c, v = _inputs(spark, tables_dir)
    return ops.department_rank_by_two_wheelers(
        ops.weighted_department_totals(ops.two_wheeler_pairs(c, v)))


DEPARTMENT_RANK_BY_TWO_WHEELERS_SQL = f"""
WITH {format_accidents_cte()},
d AS (SELECT department, count(*) AS total_accidents FROM fa WHERE department IS NOT NULL GROUP BY 1)
SELECT department, total_accidents, CAST(dense_rank() OVER (ORDER BY total_accidents DESC) AS INTEGER) AS rank,
       total_accidents / sum(total_accidents) OVER () AS share
FROM d
"""


def two_wheeler_collision_partners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kinds of vehicle involved together with two-wheelers, and how often."""
    c, v = _inputs(spark, tables_dir)
    return ops.two_wheeler_collision_partners(c, v)


TWO_WHEELER_COLLISION_PARTNERS_SQL = f"""
WITH v AS (SELECT DISTINCT Num_Acc, id_vehicule, {int_code('catv')} AS cat FROM vehicules
           WHERE Num_Acc IN (SELECT Num_Acc FROM caracteristiques)),
t AS (SELECT * FROM v WHERE cat IN {TWO_WHEELER})
SELECT v.cat AS partner_category, count(DISTINCT v.Num_Acc) AS accidents,
       count(DISTINCT v.Num_Acc) / (SELECT count(DISTINCT Num_Acc) FROM t) AS share
FROM t JOIN v ON t.Num_Acc = v.Num_Acc AND t.id_vehicule <> v.id_vehicule
GROUP BY v.cat
"""


def accident_code_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accident rows failing a code check, with the sorted list of reasons."""
    c, _ = _inputs(spark, tables_dir)
    _, quarantine = ops.accident_code_validation(c)
    return quarantine


_VALID_DEPARTMENTS_SQL = ", ".join(f"'{d}'" for d in ops.VALID_DEPARTMENTS)

ACCIDENT_CODE_VALIDATION_SQL = f"""
WITH t AS (SELECT Num_Acc, trim(jour) AS j, trim(mois) AS m, trim(an) AS a, trim(lat) AS la, trim(long) AS lo,
                  {department('dep')} AS d, {int_code('lum')} AS l, {int_code('atm')} AS w, {_HOUR} AS h
           FROM caracteristiques),
r AS (SELECT Num_Acc, list_sort(list_filter([
        CASE WHEN NOT coalesce(regexp_full_match(j, '[0-9]+') AND regexp_full_match(m, '[0-9]+')
                               AND regexp_full_match(a, '[0-9]+')
                               AND try(make_date(CAST(a AS INTEGER), CAST(m AS INTEGER), CAST(j AS INTEGER))) IS NOT NULL,
                               false) THEN 'date' END,
        CASE WHEN d IS NULL OR d NOT IN ({_VALID_DEPARTMENTS_SQL}) THEN 'dep' END,
        CASE WHEN h IS NULL THEN 'hour' END,
        CASE WHEN NOT coalesce(l BETWEEN 1 AND 5 OR l = -1, false) THEN 'lighting' END,
        CASE WHEN NOT coalesce(regexp_full_match(la, '[+-]?[0-9]+([.,][0-9]+)?')
                               AND regexp_full_match(lo, '[+-]?[0-9]+([.,][0-9]+)?')
                               AND TRY_CAST(replace(la, ',', '.') AS DECIMAL(38,10)) BETWEEN -90 AND 90
                               AND TRY_CAST(replace(lo, ',', '.') AS DECIMAL(38,10)) BETWEEN -180 AND 180,
                               false) THEN 'position' END,
        CASE WHEN NOT coalesce(w BETWEEN 1 AND 9 OR w = -1, false) THEN 'weather' END], lambda x: x IS NOT NULL)) AS reasons
      FROM t)
SELECT Num_Acc, reasons FROM r WHERE len(reasons) > 0
"""


def accident_geo_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents and two-wheelers per tenth-of-a-degree cell."""
    c, v = _inputs(spark, tables_dir)
    return ops.accident_geo_grid(c, v)


_COORD = "regexp_full_match(trim({c}), '[+-]?[0-9]+([.,][0-9]+)?')"


def _cell(c: str) -> str:
    return (f"(CASE WHEN {_COORD.format(c=c)} THEN CAST(floor(CAST(replace(trim({c}), ',', '.') "
            f"AS DECIMAL(38,10)) * 10) AS INTEGER) END)")


ACCIDENT_GEO_GRID_SQL = f"""
WITH cells AS (SELECT Num_Acc, {_cell('lat')} AS lat_cell, {_cell('long')} AS long_cell
               FROM caracteristiques),
ok AS (SELECT * FROM cells WHERE lat_cell IS NOT NULL AND long_cell IS NOT NULL),
a AS (SELECT lat_cell, long_cell, count(DISTINCT Num_Acc) AS accidents FROM ok GROUP BY 1, 2),
t AS (SELECT ok.lat_cell, ok.long_cell, count(*) AS two_wheelers
      FROM vehicules v JOIN ok ON v.Num_Acc = ok.Num_Acc
      WHERE {int_code('v.catv')} IN {TWO_WHEELER} GROUP BY 1, 2)
SELECT a.lat_cell, a.long_cell, a.accidents, coalesce(t.two_wheelers, 0) AS two_wheelers
FROM a LEFT JOIN t ON a.lat_cell = t.lat_cell AND a.long_cell = t.long_cell
"""


def sample_accidents_by_department(spark: SparkSession, tables_dir: str,
                                   fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Repeatable stratified one-percent sample of accidents per department."""
    c, _ = _inputs(spark, tables_dir)
    return ops.sample_accidents_by_department(c, fraction, seed)


UPSERT_KEYS = ["Num_Acc", "id_vehicule"]


def accident_upsert_source(caracteristiques: DataFrame, vehicules: DataFrame) -> DataFrame:
    """Formatted two-wheeler rows keyed by accident and vehicle id."""
    return ops.format_accidents(caracteristiques, vehicules, keep_vehicle_id=True)


def merge_accidents_job(spark: SparkSession, caracteristiques: DataFrame, vehicules: DataFrame,
                        table_path: str) -> None:
    """Merge a delivery into the formatted keyed table in place (idempotent)."""
    from roadlake.operators import merge
    from roadlake.session import work_root

    work_root(spark)
    target = merge.read_if_exists(spark, table_path)
    merged = merge.upsert(target, accident_upsert_source(caracteristiques, vehicules), UPSERT_KEYS)
    merge.replace_table(merged, table_path)


def upsert_accidents_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed table after merging the delivery into an empty table, twice."""
    from roadlake.session import new_run_dir

    c, v = _inputs(spark, tables_dir)
    table = f"{new_run_dir(spark, 'accidents-upsert')}/accidents_clean"
    merge_accidents_job(spark, c, v, table)
    merge_accidents_job(spark, c, v, table)
    return spark.read.parquet(table)


UPSERT_ACCIDENTS_CLEAN_SQL = f"""
SELECT DISTINCT v.Num_Acc, v.id_vehicule, {department('c.dep')} AS department, {int_code('c.mois')} AS month,
       {int_code('c.lum')} AS lighting, {int_code('c.atm')} AS weather
FROM vehicules v JOIN caracteristiques c ON v.Num_Acc = c.Num_Acc
WHERE {int_code('v.catv')} IN {TWO_WHEELER}
"""
