"""Jobs that write validated tables, quarantine tables and incremental extracts."""

from __future__ import annotations

import json
import logging
import os
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from roadlake.operators import accidents as acc_ops
from roadlake.operators import fuel as fuel_ops
from roadlake.operators.raw_zone import unzip_fuel_archives
from roadlake.sinks.files import write_parquet

log = logging.getLogger(__name__)


def validate_accidents_job(caracteristiques: DataFrame, valid_path: str, quarantine_path: str) -> None:
    """Rows passing every code check to the validated table, the rest with reasons to quarantine."""
    checked = caracteristiques.withColumn("reasons", acc_ops.accident_validation_reasons())
    checked = checked.persist()
    try:
        write_parquet(checked.where(F.size("reasons") == 0).drop("reasons"), valid_path)
        write_parquet(checked.where(F.size("reasons") > 0), quarantine_path)
    finally:
        checked.unpersist()


def quarantine_orphan_vehicles_job(caracteristiques: DataFrame, vehicules: DataFrame,
                                   quarantine_path: str) -> None:
    write_parquet(acc_ops.orphan_vehicles(caracteristiques, vehicules), quarantine_path)


def dedupe_accidents_job(caracteristiques: DataFrame, out_path: str) -> int:
    """Write the deduplicated accident table; returns the number of rows dropped.

    Input and output rows are counted while the table is written.
    """
    seen, kept = Observation("input_rows"), Observation("output_rows")
    counted_in = caracteristiques.observe(seen, F.count(F.lit(1)).alias("n"))
    out = acc_ops.dedupe_exact(counted_in).observe(kept, F.count(F.lit(1)).alias("n"))
    write_parquet(out, out_path)
    dropped = int(seen.get["n"]) - int(kept.get["n"])
    log.info("dedupe_accidents: %d repeated rows dropped", dropped)
    return dropped


def quarantine_fuel_prices_job(stations: DataFrame, quarantine_path: str) -> None:
    write_parquet(fuel_ops.fuel_price_quarantine(stations), quarantine_path)


def quarantine_archives_job(raw_files: DataFrame, quarantine_path: str) -> None:
    """Unreadable archives and the error, to their own table."""
    _, quarantine = unzip_fuel_archives(raw_files)
    write_parquet(quarantine, quarantine_path)


# --- Incremental sensor extract ----------------------------------------------

def _read_mark(mark_path: str) -> int:
    if not os.path.exists(mark_path):
        return 0
    with open(mark_path, encoding="utf-8") as fh:
        return int(json.load(fh)["last_id"])


def _store_mark(mark_path: str, value: int) -> None:
    tmp = f"{mark_path}.{uuid.uuid4().hex}.tmp"
    with open(tmp, "w", encoding="utf-8") as fh:
        json.dump({"last_id": value}, fh)
    os.replace(tmp, mark_path)


def incremental_extract_job(source: DataFrame, table_path: str, mark_path: str,
                            key: str = "id") -> tuple[int, int]:
    """Append rows with ``key`` above the stored mark; returns (old mark, new mark).

    Each run's rows go to the table partition named for the mark it started
    from, written in dynamic-overwrite mode, so a run that dies before storing
    its new mark rewrites the same partition when restarted instead of
    appending the rows twice. The mark is stored only after the rows are
    committed. ``mark_path`` is a small file in shared storage.
    """
    last = _read_mark(mark_path)
    rows = source.where(F.col(key) > F.lit(last))
    batch, obs = rows.withColumn("from_mark", F.lit(last)), Observation("extract")
    batch = batch.observe(obs, F.max(key).alias("top"), F.count(F.lit(1)).alias("n"))
    (batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("from_mark").parquet(table_path))
    top = obs.get["top"]
    new_mark = int(top) if top is not None else last
    _store_mark(mark_path, new_mark)
    return last, new_mark


# --- Incremental price history ------------------------------------------------

def apply_snapshot_to_history(history: DataFrame | None, prices: DataFrame) -> DataFrame:
    """Apply one snapshot's (pdv_id, fuel, snapshot, price) rows to a type-2 history.

    A key whose current price differs gets its current version closed at this
    snapshot and a new version opened; a new key opens its first version;
    keys without a price in the snapshot are left as they are.
    """
    new = prices.select("pdv_id", "fuel", F.col("snapshot").alias("valid_from"), "price")
    if history is None:
        return new.select("pdv_id", "fuel", "valid_from", F.lit(None).cast("string").alias("valid_to"),
                          "price", F.lit(True).alias("is_current"))
    keys = ["pdv_id", "fuel"]
    current = history.where("is_current")
    closed_before = history.where(~F.col("is_current"))
    j = current.alias("c").join(new.alias("n"), keys, "full_outer")
    changed = F.col("n.price").isNotNull() & F.col("c.price").isNotNull() & (F.col("n.price") != F.col("c.price"))
    fresh = F.col("c.price").isNull()
    keep = j.where(~changed & ~fresh).select(*keys, "c.valid_from", "c.valid_to", "c.price", "c.is_current")
    close = j.where(changed).select(*keys, "c.valid_from", F.col("n.valid_from").alias("valid_to"),
                                    "c.price", F.lit(False).alias("is_current"))
    opened = j.where(changed | fresh).select(*keys, "n.valid_from", F.lit(None).cast("string").alias("valid_to"),
                                             "n.price", F.lit(True).alias("is_current"))
    return closed_before.unionByName(keep).unionByName(close).unionByName(opened)


def price_history_job(spark: SparkSession, stations: DataFrame, snapshot: str, table_path: str) -> None:
    """Apply one snapshot to the price-history table in place (snapshots in order)."""
    from roadlake.operators import merge

    prices = fuel_ops.station_snapshot_prices(fuel_ops.snapshot_quotes(stations, snapshot))
    history = merge.read_if_exists(spark, table_path)
    merge.replace_table(apply_snapshot_to_history(history, prices), table_path)


def land_archive_members_job(raw_files: DataFrame, dest: str, quarantine_path: str) -> DataFrame:
    """Unpack every archive beside itself and quarantine the unreadable ones.

    Each member lands at ``<archive folder>/<member name>`` below ``dest``,
    replacing an object of the same name; unreadable archives go with their
    error to the quarantine table. Returns the manifest of landed members.
    """
    from roadlake.sinks.object_store import put_objects

    members, quarantine = unzip_fuel_archives(raw_files)
    folder = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    key = F.when(folder != "", F.concat_ws("/", folder, F.col("member"))).otherwise(F.col("member"))
    manifest = put_objects(members.select(key.alias("object_key"), "content"), dest)
    write_parquet(quarantine, quarantine_path)
    return manifest
