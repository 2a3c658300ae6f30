"""Files on storage: raw-zone listings, station XML and snapshot folders.

These read straight from a filesystem or object store with Spark's own
readers, so a listing or an XML feed is split across tasks by file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

XML_NAME = "PrixCarburants_instantane.xml"

# Declared schema of the station feed: postcode and prices stay text, so
# '01000' keeps its zero and prices are parsed later.
STATION_XML_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("_cp", T.StringType()),
    T.StructField("prix", T.ArrayType(T.StructType([
        T.StructField("_nom", T.StringType()),
        T.StructField("_id", T.StringType()),
        T.StructField("_maj", T.StringType()),
        T.StructField("_valeur", T.StringType()),
    ]))),
])


def _below(spark: SparkSession, root: str) -> Column:
    """The column path relative to ``root``."""
    base = spark._jvm.org.apache.hadoop.fs.Path(root).toUri().toString().rstrip("/")
    return F.regexp_replace("path", r"^.*?" + base.split(":", 1)[-1].replace(".", r"\.") + "/", "")


def file_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root`` (recursive): path, relative path, length, modification time.

    Only file metadata is read (``content`` is never selected). Spark's
    binary file source skips empty files and names starting with '_' or '.'.
    """
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
               .select("path", "length", "modificationTime"))
    return listing.select("path", _below(spark, root).alias("relative_path"), "length", "modificationTime")


def raw_files_from_storage(spark: SparkSession, root: str, names: str = "*") -> DataFrame:
    """Files below ``root`` whose names match the pattern ``names``, as (path, modificationTime, length, content) rows.

    ``path`` is relative to ``root``, matching the raw-zone table layout.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", names).load(root))
    return files.withColumn("path", _below(spark, root))


def read_station_xml(spark: SparkSession, path: str | list[str], encoding: str = "ISO-8859-1",
                     mode: str = "FAILFAST") -> DataFrame:
    """Station rows (``pdv`` elements) of feed files, with Spark's XML reader.

    ``FAILFAST`` makes a malformed file fail the job; ``PERMISSIVE`` keeps
    what parses. Returns (cp, prix) with prices as (nom, valeur) text.
    """
    df = (spark.read.schema(STATION_XML_SCHEMA).option("rowTag", "pdv")
          .option("encoding", encoding).option("mode", mode).xml(path))
    return df.select(F.col("_cp").alias("cp"),
                     F.transform("prix", lambda p: F.struct(p["_nom"].alias("nom"),
                                                            p["_valeur"].alias("valeur"))).alias("prix"))


def _feed_date(zone: str, file_name: str) -> Column:
    """The date folder of a feed file's relative path, empty for other files."""
    path = F.translate("relative_path", "\\", "/")
    return F.regexp_extract(path, rf"^{zone}/([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/(.*/)?{file_name}$", 1)


def snapshot_feed_files(manifest: DataFrame, snapshot: str, zone: str = "gouv_fuel", file_name: str = XML_NAME) -> list[str]:
    """Paths of one day's feed files, directly in its date folder or below it."""
    return [row.path for row in manifest.where(_feed_date(zone, file_name) == snapshot).select("path").orderBy("path").collect()]


class NoFuelSnapshotError(RuntimeError):
    """No snapshot folder holds the station feed file."""


def latest_fuel_snapshot_folder(manifest: DataFrame, zone: str = "gouv_fuel",
                                file_name: str = XML_NAME) -> str:
    """Greatest ``<zone>/<yyyy-MM-dd>`` folder that actually holds the feed file.

    A dated folder created for a failed download holds no feed and is
    skipped. Only the folder name comes back to the driver.
    """
    snap = _feed_date(zone, file_name)
    row = manifest.select(snap.alias("s")).where(F.col("s") != "").agg(F.max("s")).first()
    if row is None or row[0] is None:
        raise NoFuelSnapshotError(f"no {zone} snapshot holds {file_name}")
    return row[0]
