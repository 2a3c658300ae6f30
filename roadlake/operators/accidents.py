"""Accident and vehicle operators.

Inputs are the raw ``caracteristiques`` (one row per accident, possibly
delivered twice) and ``vehicules`` (one row per vehicle) tables with every
code as text. The formatted table pairs each two-wheeler with its accident
row; vehicles, not accidents, are counted downstream.

Scale notes: the join on ``Num_Acc`` is an equi-join left to Spark, which
shuffles both sides by key (or broadcasts a side that AQE measures as small).
One placeholder accident number may hold a large share of the vehicle rows;
AQE's skew-join handling splits that partition. Aggregations run with
map-side partial aggregation, so hot departments are pre-aggregated before
the shuffle.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlake.functions.codes import (
    TWO_WHEELER_CATEGORIES,
    decimal_coordinate,
    department_code,
    hour_of_day,
    int_code,
    is_two_wheeler,
)


def two_wheeler_vehicles(vehicules: DataFrame) -> DataFrame:
    """Vehicle rows of a moped, scooter or motorcycle, with catv as an int."""
    catv = int_code("catv")
    return (vehicules.where(is_two_wheeler("catv"))
            .select("Num_Acc", "id_vehicule", "num_veh", catv.alias("catv")))


def accident_attributes(caracteristiques: DataFrame, *keys: str) -> DataFrame:
    """Typed accident attributes: department, month, lighting and weather, after the ``keys`` and the number."""
    return caracteristiques.select(
        *keys, "Num_Acc",
        department_code("dep").alias("department"),
        int_code("mois").alias("month"),
        int_code("lum").alias("lighting"),
        int_code("atm").alias("weather"),
    )


def format_accidents(caracteristiques: DataFrame, vehicules: DataFrame,
                     keep_vehicle_id: bool = False, within: tuple[str, ...] = ()) -> DataFrame:
    """One row per two-wheeler vehicle row per matching accident row.

    With ``within``, rows only match when they agree in these columns too.

    Repeated rows on either side multiply, and vehicles without an accident
    vanish (inner join). The category filter runs before the join and is
    pushed to the scan as a projection of ``catv`` only.
    """
    cols = [*within, "Num_Acc", "id_vehicule"] if keep_vehicle_id else [*within, "Num_Acc"]
    vehicles = vehicules.where(is_two_wheeler("catv")).select(*cols)
    out = vehicles.join(accident_attributes(caracteristiques, *within), [*within, "Num_Acc"], "inner")
    tail = ["department", "month", "lighting", "weather"]
    return out.select(*cols, *tail)


def vehicle_counts(vehicules: DataFrame) -> DataFrame:
    """Per accident number: vehicle rows and two-wheeler rows (repeats included).

    A partial aggregation, so a placeholder number holding a large share of
    the vehicle rows becomes one row before any shuffle or join.
    """
    return vehicules.groupBy("Num_Acc").agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.count(F.when(is_two_wheeler("catv"), 1)).alias("two_wheelers"))


def two_wheeler_pairs(caracteristiques: DataFrame, vehicules: DataFrame) -> DataFrame:
    """Accident rows with the number ``n`` of two-wheeler rows sharing their number.

    Summing ``n`` over accident rows counts the formatted (vehicle, accident)
    pairs without materialising them; the join input is one row per number.
    """
    counts = (vehicules.where(is_two_wheeler("catv"))
              .groupBy("Num_Acc").agg(F.count(F.lit(1)).alias("n")))
    return accident_attributes_full(caracteristiques).join(counts, "Num_Acc")


def accident_attributes_full(caracteristiques: DataFrame) -> DataFrame:
    """Typed attributes plus the hour of day."""
    return caracteristiques.select(
        "Num_Acc", department_code("dep").alias("department"), int_code("mois").alias("month"),
        int_code("lum").alias("lighting"), int_code("atm").alias("weather"),
        hour_of_day("hrmn").alias("hour"))


def weighted_department_totals(pairs: DataFrame) -> DataFrame:
    """accidents_by_department computed from counted pairs (same result, no fan-out)."""
    n = F.col("n")
    return pairs.groupBy("department").agg(
        F.sum(n).alias("total_accidents"),
        (F.sum(F.col("weather") * n) / F.sum(F.when(F.col("weather").isNotNull(), n))).alias("avg_weather_score"))


def accidents_by_department(accidents_clean: DataFrame) -> DataFrame:
    """Two-wheelers per department and their mean weather code.

    ``total_accidents`` counts formatted rows (vehicle-accident pairs);
    ``avg_weather_score`` averages the raw weather code, -1 included.
    """
    return accidents_clean.groupBy("department").agg(
        F.count(F.lit(1)).alias("total_accidents"),
        F.avg("weather").alias("avg_weather_score"),
    )


def orphan_vehicles(caracteristiques: DataFrame, vehicules: DataFrame) -> DataFrame:
    """Vehicle rows whose accident number has no accident record (anti-join)."""
    keys = caracteristiques.select("Num_Acc").where(F.col("Num_Acc").isNotNull())
    return (vehicules.join(keys, "Num_Acc", "left_anti")
            .select("Num_Acc", "id_vehicule", "num_veh", "catv"))


def dedupe_exact(df: DataFrame) -> DataFrame:
    """One row per distinct row, comparing all columns (null equals null)."""
    return df.dropDuplicates()


def accidents_by_month_department(caracteristiques: DataFrame,
                                  vehicules: DataFrame) -> DataFrame:
    """Accidents and two-wheelers per (department, month)."""
    attrs = accident_attributes(caracteristiques)
    accidents = (attrs.where(F.col("department").isNotNull() & F.col("month").isNotNull())
                 .groupBy("department", "month")
                 .agg(F.countDistinct("Num_Acc").alias("accidents")))
    pairs = (two_wheeler_pairs(caracteristiques, vehicules)
             .where(F.col("department").isNotNull() & F.col("month").isNotNull())
             .groupBy("department", "month")
             .agg(F.sum("n").alias("two_wheelers")))
    return (accidents.join(pairs, ["department", "month"], "left")
            .select("department", "month", "accidents",
                    F.coalesce("two_wheelers", F.lit(0)).cast("long").alias("two_wheelers")))


def two_wheeler_share_by_department(caracteristiques: DataFrame,
                                    vehicules: DataFrame) -> DataFrame:
    """Share of vehicles in accidents that are two-wheelers, per department.

    Vehicles are counted per accident number before the join, so each
    accident row meets one pre-aggregated row.
    """
    accidents = caracteristiques.select("Num_Acc", department_code("dep").alias("department"))
    pairs = (accidents.where(F.col("department").isNotNull())
             .join(vehicle_counts(vehicules), "Num_Acc"))
    agg = pairs.groupBy("department").agg(
        F.sum("vehicles").alias("vehicles"), F.sum("two_wheelers").alias("two_wheelers"))
    return agg.withColumn("share", F.col("two_wheelers") / F.col("vehicles"))


def accident_conditions_cube(caracteristiques: DataFrame) -> DataFrame:
    """Distinct accidents by lighting x weather, with both subtotals and the total.

    ``cube`` builds all four grouping sets in one pass; ``grouping`` tells a
    subtotal apart from a null code.
    """
    df = caracteristiques.select("Num_Acc", int_code("lum").alias("lighting"),
                                 int_code("atm").alias("weather"))
    return (df.cube("lighting", "weather")
            .agg(F.countDistinct("Num_Acc").alias("accidents"),
                 (F.grouping("lighting") == 1).alias("lighting_total"),
                 (F.grouping("weather") == 1).alias("weather_total"))
            .select("lighting", "weather", "lighting_total", "weather_total", "accidents"))


def accident_hour_profile(spark, caracteristiques: DataFrame, vehicules: DataFrame) -> DataFrame:
    """Accidents and two-wheelers per hour of day, 24 rows, zeros included."""
    hours = caracteristiques.select("Num_Acc", hour_of_day("hrmn").alias("hour"))
    accidents = (hours.where(F.col("hour").isNotNull()).groupBy("hour")
                 .agg(F.countDistinct("Num_Acc").alias("accidents")))
    two = (two_wheeler_pairs(caracteristiques, vehicules).where(F.col("hour").isNotNull())
           .groupBy("hour").agg(F.sum("n").alias("two_wheelers")))
    all_hours = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    return (all_hours.join(accidents, "hour", "left").join(two, "hour", "left")
            .select("hour", F.coalesce("accidents", F.lit(0)).cast("long").alias("accidents"),
                    F.coalesce("two_wheelers", F.lit(0)).cast("long").alias("two_wheelers")))


def vehicles_per_accident_histogram(caracteristiques: DataFrame,
                                    vehicules: DataFrame) -> DataFrame:
    """How many accidents have 0, 1, 2, ... vehicle rows.

    Vehicle rows are counted per accident number first (partial aggregation
    absorbs placeholder numbers holding many rows), then joined to the
    distinct accident numbers.
    """
    per_acc = vehicules.groupBy("Num_Acc").agg(F.count(F.lit(1)).alias("n"))
    accidents = caracteristiques.select("Num_Acc").where(F.col("Num_Acc").isNotNull()).distinct()
    n = accidents.join(per_acc, "Num_Acc", "left").select(
        F.coalesce("n", F.lit(0)).cast("long").alias("vehicles"))
    return n.groupBy("vehicles").agg(F.count(F.lit(1)).alias("accidents"))


def department_rank_by_two_wheelers(by_department: DataFrame) -> DataFrame:
    """Dense rank of departments by two-wheelers and their national share.

    The input is one row per department, so the single-partition window is
    bounded by the number of departments, not by the data.
    """
    d = by_department.where(F.col("department").isNotNull())
    w = Window.orderBy(F.desc("total_accidents"))
    total = Window.partitionBy()
    return d.select(
        "department", "total_accidents",
        F.dense_rank().over(w).cast("int").alias("rank"),
        (F.col("total_accidents") / F.sum("total_accidents").over(total)).alias("share"))


def accident_geo_grid(caracteristiques: DataFrame, vehicules: DataFrame) -> DataFrame:
    """Accidents and two-wheelers per tenth-of-a-degree cell.

    Cells come from the exact decimal coordinates; two-wheelers are counted
    per accident number before they meet the cells.
    """
    lat = decimal_coordinate("lat")
    lon = decimal_coordinate("long")
    # A two-digit decimal keeps all digits of the product; an integer would not.
    ten = F.lit(Decimal(10))
    cells = (caracteristiques
             .select("Num_Acc", F.floor(lat * ten).cast("int").alias("lat_cell"),
                     F.floor(lon * ten).cast("int").alias("long_cell"))
             .where(F.col("lat_cell").isNotNull() & F.col("long_cell").isNotNull()))
    accidents = cells.groupBy("lat_cell", "long_cell").agg(
        F.countDistinct("Num_Acc").alias("accidents"))
    counts = (vehicules.where(is_two_wheeler("catv"))
              .groupBy("Num_Acc").agg(F.count(F.lit(1)).alias("n")))
    two = (cells.join(counts, "Num_Acc")
           .groupBy("lat_cell", "long_cell").agg(F.sum("n").alias("two_wheelers")))
    return (accidents.join(two, ["lat_cell", "long_cell"], "left")
            .select("lat_cell", "long_cell", "accidents",
                    F.coalesce("two_wheelers", F.lit(0)).cast("long").alias("two_wheelers")))


def two_wheeler_collision_partners(caracteristiques: DataFrame, vehicules: DataFrame) -> DataFrame:
    """Vehicle categories that two-wheelers meet in accidents, and in what share of them.

    Only known accidents with a two-wheeler are considered, each once. A
    category counts when some two-wheeler has another vehicle of it beside it,
    so a lone two-wheeler has no partner. Vehicle rows that repeat an
    id_vehicule are one vehicle, unreadable categories count as null.

    Vehicles are counted per accident and category first, so an accident
    number with very many vehicles becomes a few rows before any join.
    """
    counts = (vehicules.select("Num_Acc", "id_vehicule", int_code("catv").alias("partner_category"))
              .dropDuplicates(["id_vehicule"])
              .groupBy("Num_Acc", "partner_category").agg(F.count(F.lit(1)).alias("vehicles")))
    two_wheeler = F.coalesce(F.col("partner_category").isin(*TWO_WHEELER_CATEGORIES), F.lit(False))
    known = caracteristiques.select("Num_Acc").distinct()
    considered = (counts.where(two_wheeler).groupBy("Num_Acc").agg(F.sum("vehicles").alias("two_wheelers"))
                  .join(known, "Num_Acc"))
    total = considered.count()
    # A two-wheeler's own category needs a second two-wheeler beside it.
    met = (counts.join(considered, "Num_Acc").where(~two_wheeler | (F.col("two_wheelers") > 1))
           .groupBy("partner_category").agg(F.count(F.lit(1)).alias("accidents")))
    return met.select("partner_category", "accidents", F.try_divide("accidents", F.lit(total)).alias("share"))


# Department codes accepted by the validation: metropolitan 01..95 with
# Corsica as 2A/2B instead of 20, and the overseas departments.
VALID_DEPARTMENTS = (
    [f"{i:02d}" for i in range(1, 20)] + ["2A", "2B"]
    + [f"{i:02d}" for i in range(21, 96)] + ["971", "972", "973", "974", "976"]
)


def _real_date(jour: Column, mois: Column, an: Column) -> Column:
    d, m, y = (F.trim(c) for c in (jour, mois, an))
    ok = d.rlike(r"^[0-9]+$") & m.rlike(r"^[0-9]+$") & y.rlike(r"^[0-9]+$")
    made = F.try_make_timestamp_ntz(y.try_cast("int"), m.try_cast("int"), d.try_cast("int"),
                                    F.lit(0), F.lit(0), F.lit(0))
    return F.coalesce(ok & made.isNotNull(), F.lit(False))


def accident_validation_reasons() -> Column:
    """Array of failed checks for one accident row, sorted, empty when valid."""
    dep = department_code("dep")
    lum = int_code("lum")
    atm = int_code("atm")
    lat = decimal_coordinate("lat")
    lon = decimal_coordinate("long")
    checks = [
        ("date", _real_date(F.col("jour"), F.col("mois"), F.col("an"))),
        ("dep", F.coalesce(dep.isin(*VALID_DEPARTMENTS), F.lit(False))),
        ("hour", hour_of_day("hrmn").isNotNull()),
        ("lighting", F.coalesce(lum.between(1, 5) | (lum == -1), F.lit(False))),
        ("position", F.coalesce(lat.between(-90, 90) & lon.between(-180, 180), F.lit(False))),
        ("weather", F.coalesce(atm.between(1, 9) | (atm == -1), F.lit(False))),
    ]
    reasons = F.array(*[F.when(~ok, F.lit(name)) for name, ok in checks])
    return F.array_compact(reasons)


def accident_code_validation(caracteristiques: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split accident rows into (valid rows, quarantined rows with reasons)."""
    checked = caracteristiques.withColumn("reasons", accident_validation_reasons())
    valid = checked.where(F.size("reasons") == 0).drop("reasons")
    quarantine = checked.where(F.size("reasons") > 0).select("Num_Acc", "reasons")
    return valid, quarantine


def sample_accidents_by_department(caracteristiques: DataFrame, fraction: float = 0.01,
                                   seed: int = 42) -> DataFrame:
    """Repeatable stratified Bernoulli sample of accidents per department.

    Each accident is kept when a hash of (seed, Num_Acc) falls below the
    fraction, so the draw is independent per accident, repeatable and
    needs no shuffle. A department the draw leaves empty gets its accident
    with the smallest hash instead (one ``min_by`` per department, which is
    partial-aggregated, so no department is collected in one task).
    """
    pop = (caracteristiques
           .select("Num_Acc", department_code("dep").alias("department"))
           .where(F.col("department").isNotNull())
           .dropDuplicates(["Num_Acc", "department"]))
    u = (F.xxhash64(F.lit(seed), "Num_Acc").bitwiseAND(F.lit((1 << 53) - 1))
         / F.lit(float(1 << 53)))
    scored = pop.withColumn("u", u)
    chosen = scored.where(F.col("u") < fraction)
    fallback = (scored.groupBy("department")
                .agg(F.min_by("Num_Acc", "u").alias("Num_Acc"),
                     F.min("u").alias("min_u"))
                .where(F.col("min_u") >= fraction)
                .select("Num_Acc", "department"))
    return chosen.select("Num_Acc", "department").unionByName(fallback)
