"""Department report jobs: accidents joined with the newest fuel prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlake.operators import accidents as acc_ops
from roadlake.operators import fuel as fuel_ops
from roadlake.operators import report as ops
from roadlake.plans.sql_parts import format_accidents_cte, quotes_cte
from roadlake.session import use_utc
from roadlake.sources.tables import read_table


def report_inputs(spark: SparkSession, tables_dir: str, strict: bool = True):
    """(accidents per department, newest fuel mean per department)."""
    use_utc(spark)
    c = read_table(spark, tables_dir, "caracteristiques")
    v = read_table(spark, tables_dir, "vehicules")
    s = read_table(spark, tables_dir, "stations")
    by_dep = acc_ops.weighted_department_totals(acc_ops.two_wheeler_pairs(c, v))
    fuel = fuel_ops.format_fuel_prices(s, strict=strict)
    return by_dep, fuel


_REPORT_BASE = f"""
WITH {format_accidents_cte()},
a AS (SELECT department, count(*) AS total_accidents, avg(weather) AS avg_weather_score
      FROM fa WHERE department IS NOT NULL GROUP BY 1),
e AS (SELECT cp, unnest(prix) AS p FROM stations
      WHERE snapshot = (SELECT max(snapshot) FROM stations) AND length(cp) >= 2),
f AS (SELECT substring(cp, 1, 2) AS department, avg(CAST(trim(p.valeur) AS DOUBLE)) AS mean
      FROM e WHERE length(trim(p.valeur)) > 0 GROUP BY 1),
r AS (SELECT a.department, total_accidents, avg_weather_score, mean
      FROM a JOIN f ON a.department = f.department)"""


def department_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-wheelers, mean weather code and newest mean fuel price per department."""
    return ops.department_report(*report_inputs(spark, tables_dir))


DEPARTMENT_REPORT_SQL = _REPORT_BASE + """
SELECT department, total_accidents, avg_weather_score, round(mean, 3) AS avg_fuel_price
FROM r ORDER BY mean DESC, department
"""


def top_departments(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """First n rows of the report, in report order."""
    return ops.top_departments(*report_inputs(spark, tables_dir), n=n)


TOP_DEPARTMENTS_SQL = _REPORT_BASE + """
SELECT CAST(row_number() OVER (ORDER BY mean DESC, department) AS INTEGER) AS position,
       department, total_accidents, avg_weather_score, round(mean, 3) AS avg_fuel_price
FROM r ORDER BY mean DESC, department LIMIT 10
"""


def department_report_unmatched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departments present on only one side of the report join."""
    return ops.department_report_unmatched(*report_inputs(spark, tables_dir))


DEPARTMENT_REPORT_UNMATCHED_SQL = f"""
WITH {format_accidents_cte()},
a AS (SELECT department, count(*) AS total_accidents FROM fa WHERE department IS NOT NULL GROUP BY 1),
e AS (SELECT cp, unnest(prix) AS p FROM stations
      WHERE snapshot = (SELECT max(snapshot) FROM stations) AND length(cp) >= 2),
f AS (SELECT substring(cp, 1, 2) AS department, avg(CAST(trim(p.valeur) AS DOUBLE)) AS mean
      FROM e WHERE length(trim(p.valeur)) > 0 GROUP BY 1)
SELECT coalesce(a.department, f.department) AS department,
       CASE WHEN a.department IS NULL THEN 'fuel_only' ELSE 'accidents_only' END AS side,
       a.total_accidents, round(f.mean, 3) AS avg_fuel_price
FROM a FULL OUTER JOIN f ON a.department = f.department
WHERE a.department IS NULL OR f.department IS NULL
"""


def department_report_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report recomputed for every snapshot, with positions."""
    use_utc(spark)
    c = read_table(spark, tables_dir, "caracteristiques")
    v = read_table(spark, tables_dir, "vehicules")
    s = read_table(spark, tables_dir, "stations")
    by_dep = acc_ops.weighted_department_totals(acc_ops.two_wheeler_pairs(c, v))
    return ops.department_report_history(by_dep, fuel_ops.fuel_price_quotes(s))


DEPARTMENT_REPORT_HISTORY_SQL = f"""
WITH {format_accidents_cte()}, {quotes_cte()},
a AS (SELECT department, count(*) AS total_accidents, avg(weather) AS avg_weather_score
      FROM fa WHERE department IS NOT NULL GROUP BY 1),
f AS (SELECT snapshot, department, avg(price) AS mean FROM q GROUP BY 1, 2)
SELECT f.snapshot, f.department,
       CAST(row_number() OVER (PARTITION BY f.snapshot ORDER BY f.mean DESC, f.department) AS INTEGER) AS position,
       a.total_accidents, a.avg_weather_score, round(f.mean, 3) AS avg_fuel_price
FROM f JOIN a ON a.department = f.department
"""


def fuel_accident_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson and Spearman correlation across the report's departments."""
    return ops.fuel_accident_correlation(*report_inputs(spark, tables_dir))


def publish_risk_index_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed search documents built from the report (what gets indexed)."""
    return ops.index_documents(department_report(spark, tables_dir))


PUBLISH_RISK_INDEX_SQL = _REPORT_BASE + """
SELECT department, CAST(total_accidents AS INTEGER) AS total_accidents,
       CAST(round(mean, 3) AS FLOAT) AS avg_fuel_price,
       CASE WHEN total_accidents IS NULL THEN NULL
            WHEN total_accidents > 1000 THEN 'Red Zone (Dangerous)'
            WHEN total_accidents > 600 THEN 'Orange Zone' ELSE 'Green Zone (Safe)' END AS risk_category
FROM r
"""


def risk_tier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departments and two-wheelers per risk tier."""
    return ops.risk_tier_counts(publish_risk_index_documents(spark, tables_dir))


RISK_TIER_COUNTS_SQL = f"""
WITH d AS ({PUBLISH_RISK_INDEX_SQL})
SELECT risk_category, count(*) AS departments, CAST(sum(total_accidents) AS BIGINT) AS total_accidents
FROM d GROUP BY 1
"""


def department_report_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-wheelers and mean weather code per department and accident month,
    with the department's newest mean fuel price."""
    use_utc(spark)
    c = read_table(spark, tables_dir, "caracteristiques")
    v = read_table(spark, tables_dir, "vehicules")
    s = read_table(spark, tables_dir, "stations")
    return ops.department_report_by_month(acc_ops.two_wheeler_pairs(c, v),
                                          fuel_ops.format_fuel_prices(s, strict=True))


DEPARTMENT_REPORT_BY_MONTH_SQL = f"""
WITH {format_accidents_cte()},
a AS (SELECT department, month, count(*) AS total_accidents, avg(weather) AS avg_weather_score
      FROM fa WHERE department IS NOT NULL AND month IS NOT NULL GROUP BY 1, 2),
e AS (SELECT cp, unnest(prix) AS p FROM stations
      WHERE snapshot = (SELECT max(snapshot) FROM stations) AND length(cp) >= 2),
f AS (SELECT substring(cp, 1, 2) AS department, avg(CAST(trim(p.valeur) AS DOUBLE)) AS mean
      FROM e WHERE length(trim(p.valeur)) > 0 GROUP BY 1)
SELECT a.department, a.month, total_accidents, avg_weather_score, round(mean, 3) AS avg_fuel_price
FROM a JOIN f ON a.department = f.department
"""
