"""The department report and what derives from it.

The report joins two aggregates, both one row per department, so the join
input is bounded by the number of department codes, never by the raw data.
Spark's adaptive execution measures both sides at run time and broadcasts
one when it is small, which is the checked-size broadcast this join needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlake.functions.prices import round_price

# Risk tiers of the search index: strictly above 1000 two-wheelers is red,
# strictly above 600 orange, otherwise green.
RED_ZONE = "Red Zone (Dangerous)"
ORANGE_ZONE = "Orange Zone"
GREEN_ZONE = "Green Zone (Safe)"
RED_THRESHOLD = 1000
ORANGE_THRESHOLD = 600


def report_unrounded(by_department: DataFrame, fuel: DataFrame) -> DataFrame:
    """Departments present on both sides, with the unrounded fuel mean."""
    acc = by_department.where(F.col("department").isNotNull())
    return acc.join(fuel, "department", "inner")


def department_report(by_department: DataFrame, fuel: DataFrame) -> DataFrame:
    """Sorted report: unrounded price descending, department ascending, then rounded."""
    joined = report_unrounded(by_department, fuel)
    return (joined.orderBy(F.desc("avg_fuel_price"), F.asc("department"))
            .select("department", "total_accidents", "avg_weather_score",
                    round_price("avg_fuel_price").alias("avg_fuel_price")))


def top_departments(by_department: DataFrame, fuel: DataFrame, n: int = 10) -> DataFrame:
    """First n report rows with their position (a top-n, planned as a limit sort)."""
    joined = report_unrounded(by_department, fuel)
    w = Window.orderBy(F.desc("avg_fuel_price"), F.asc("department"))
    top = joined.orderBy(F.desc("avg_fuel_price"), F.asc("department")).limit(n)
    return (top.select(F.row_number().over(w).cast("int").alias("position"),
                       "department", "total_accidents", "avg_weather_score",
                       round_price("avg_fuel_price").alias("avg_fuel_price"))
            .orderBy("position"))


def department_report_unmatched(by_department: DataFrame, fuel: DataFrame) -> DataFrame:
    """Departments on exactly one side of the report join."""
    acc = by_department.where(F.col("department").isNotNull()).select(
        "department", "total_accidents", F.lit(True).alias("has_acc"))
    f = fuel.select("department", "avg_fuel_price", F.lit(True).alias("has_fuel"))
    both = acc.join(f, "department", "full_outer")
    return (both.where(F.col("has_acc").isNull() | F.col("has_fuel").isNull())
            .select("department",
                    F.when(F.col("has_acc"), "accidents_only").otherwise("fuel_only").alias("side"),
                    "total_accidents", round_price("avg_fuel_price").alias("avg_fuel_price")))


def department_report_history(by_department: DataFrame, quotes: DataFrame) -> DataFrame:
    """The report recomputed against every snapshot, with the position in each."""
    fuel = quotes.groupBy("snapshot", "department").agg(F.avg("price").alias("mean"))
    acc = by_department.where(F.col("department").isNotNull())
    joined = fuel.join(acc, "department")
    w = Window.partitionBy("snapshot").orderBy(F.desc("mean"), F.asc("department"))
    return joined.select("snapshot", "department",
                         F.row_number().over(w).cast("int").alias("position"),
                         "total_accidents", "avg_weather_score",
                         round_price("mean").alias("avg_fuel_price"))


def fuel_accident_correlation(by_department: DataFrame, fuel: DataFrame) -> DataFrame:
    """Pearson and Spearman correlation of fuel price and two-wheelers.

    The input is the joined report (one row per department), so ranking it
    in one window partition is bounded by the number of departments.
    """
    r = report_unrounded(by_department, fuel).select(
        F.col("avg_fuel_price").alias("x"), F.col("total_accidents").cast("double").alias("y"))

    def avg_rank(c: str):
        w = Window.orderBy(c)
        ties = Window.partitionBy(c)
        return F.rank().over(w) + (F.count(F.lit(1)).over(ties) - 1) / 2.0

    ranked = r.select("x", "y", avg_rank("x").alias("rx"), avg_rank("y").alias("ry"))

    def correlation(a: str, b: str) -> Column:
        """Null when either side does not vary."""
        return F.covar_pop(a, b) / F.nullif(F.stddev_pop(a) * F.stddev_pop(b), F.lit(0.0))

    return ranked.agg(F.count(F.lit(1)).alias("departments"),
                      correlation("x", "y").alias("pearson"),
                      correlation("rx", "ry").alias("spearman"))


def risk_category(total: str | Column) -> Column:
    """Risk tier of a two-wheeler count; both bounds are strict, null stays null."""
    c = F.col(total) if isinstance(total, str) else total
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(c > RED_THRESHOLD, RED_ZONE)
            .when(c > ORANGE_THRESHOLD, ORANGE_ZONE)
            .otherwise(GREEN_ZONE))


def index_documents(report: DataFrame) -> DataFrame:
    """Search documents: typed fields plus the risk tier."""
    return report.select(
        "department",
        F.col("total_accidents").cast("int").alias("total_accidents"),
        F.col("avg_fuel_price").cast("float").alias("avg_fuel_price"),
        risk_category("total_accidents").alias("risk_category"))


def risk_tier_counts(documents: DataFrame) -> DataFrame:
    return documents.groupBy("risk_category").agg(
        F.count(F.lit(1)).alias("departments"),
        F.sum("total_accidents").cast("long").alias("total_accidents"))


def department_report_by_month(pairs_by_month: DataFrame, fuel: DataFrame) -> DataFrame:
    """The report split by accident month: two-wheelers per (department, month).

    ``pairs_by_month`` has department, month, n (two-wheeler rows per
    accident row) and weather. Departments without a fuel price drop out, as
    in the report; the newest fuel mean is repeated on each month.
    """
    n = F.col("n")
    agg = (pairs_by_month.where(F.col("department").isNotNull() & F.col("month").isNotNull())
           .groupBy("department", "month").agg(
               F.sum(n).alias("total_accidents"),
               (F.sum(F.col("weather") * n) / F.sum(F.when(F.col("weather").isNotNull(), n)))
               .alias("avg_weather_score")))
    return (agg.join(fuel, "department")
            .select("department", "month", "total_accidents", "avg_weather_score",
                    round_price("avg_fuel_price").alias("avg_fuel_price")))
