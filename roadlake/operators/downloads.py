"""What recorded downloads leave in the raw zone.

Every usable catalog response starts a run that downloads its matching
resources in list order, each to the place of its target file. A download that
fails leaves the file that is there. So a file in place comes from the last
successful download of its target, perhaps of an earlier run. The fuel archive
is fetched on its own and lands under the date of the download.

Winners are chosen by times and keys alone; contents are joined to them after.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.operators import catalog
from roadlake.operators.accidents import format_accidents
from roadlake.operators.ingest import ACCIDENT_ZONE, FUEL_MEMBER, FUEL_ZONE
from roadlake.operators.raw_zone import accident_number, expand_archives, parse_accident_csvs

#: How the address of the fuel archive ends.
FUEL_ADDRESS = "/opendata/instantane"
ACCIDENT_FIELDS = ("Num_Acc", "dep", "mois", "lum", "atm", "catv")


def _successful(fetched: DataFrame) -> DataFrame:
    """url, fetched_at and content of the successful attempts; an empty body is an empty file."""
    return (fetched.where("status = 200").dropDuplicates(["url", "fetched_at"])
            .select("url", "fetched_at", F.coalesce("content", F.lit(b"")).alias("content")))


def accident_files_in_place(responses: DataFrame, fetched: DataFrame, year: str = "2023") -> DataFrame:
    """dataset_id, target_name, url and content of each accident file after all runs.

    ``fetched`` (url, status, fetched_at, content) has one row per attempt; of
    several successful ones for a URL the last counts.
    """
    runs = catalog.parsed_responses(responses).where("usable").select(
        "response_id", "dataset_id", F.col("fetched_at").alias("run_at"))
    planned = catalog.matched_resources(catalog.catalog_resources(responses), year).join(runs, "response_id")
    attempts = _successful(fetched)
    last = (planned.join(attempts.select("url", "fetched_at"), "url").groupBy("dataset_id", "target_name")
            .agg(F.max(F.struct("run_at", "response_id", "pos", "fetched_at", "url")).alias("last"))
            .select("dataset_id", "target_name", "last.url", "last.fetched_at"))
    return last.join(attempts, ["url", "fetched_at"]).select("dataset_id", "target_name", "url", "content")


def accident_objects(files: DataFrame, year: str = "2023") -> DataFrame:
    """object_key and content to land ``accident_files_in_place``."""
    return files.select(F.concat_ws("/", F.lit(ACCIDENT_ZONE), F.lit(year), "dataset_id", "target_name").alias("object_key"), "content")


def fuel_objects(downloads: DataFrame) -> DataFrame:
    """object_key and content that downloads of the fuel archive (status, fetched_at, content) leave in place.

    The archive lands as gouv_fuel/<date>/data.zip, its members beside it with
    their own folders. Later downloads of a day replace equal names. Members of
    an unreadable archive are not touched.
    """
    archives = (downloads.where("status = 200").dropDuplicates(["fetched_at"])
                .select(F.concat(F.date_format("fetched_at", "yyyy-MM-dd/HH:mm:ss.SSSSSS"), F.lit(".zip")).alias("path"),
                        F.coalesce("content", F.lit(b"")).alias("content")))
    # Names that would lead out of the folder stay in it.
    inside = F.regexp_replace(F.translate("member", "\\", "/"), r"^/+|(?<=^|/)\.{1,2}/", "")
    members = expand_archives(archives).where("error is null").select("path", inside.alias("name"), "content")
    files = archives.select("path", F.lit("data.zip").alias("name"), "content").unionByName(members)
    key = F.concat_ws("/", F.lit(FUEL_ZONE), F.substring_index("path", "/", 1), "name")
    return files.groupBy(key.alias("object_key")).agg(F.max_by("content", "path").alias("content"))


def accident_lines(files: DataFrame) -> DataFrame:
    """Every line of landed accident files (path, content), with the dataset and target file of its path."""
    place = rf"^{ACCIDENT_ZONE}/[^/]+/([^/]+)/([^/]+)$"
    return parse_accident_csvs(files, ACCIDENT_FIELDS).select(
        F.regexp_extract("path", place, 1).alias("dataset_id"), F.regexp_extract("path", place, 2).alias("target_name"),
        "path", "line", "ok", accident_number().alias("Num_Acc"), *ACCIDENT_FIELDS[1:])


def format_accident_lines(lines: DataFrame) -> DataFrame:
    """The formatted two-wheeler table of every dataset; lines of different datasets never meet."""
    read = lines.where("ok and Num_Acc is not null")
    return format_accidents(read.where("target_name = 'caracteristiques.csv'"), read.where("target_name = 'vehicules.csv'"),
                            within=("dataset_id",))


def newest_feed(files: DataFrame) -> str | None:
    """Path of the newest well-formed station feed directly below a date folder of ``files`` (path, content)."""
    from xml.parsers import expat

    import pandas as pd

    def well_formed(content: bytes) -> bool:
        try:
            expat.ParserCreate().Parse(content, True)
            return True
        except expat.ExpatError:
            return False

    def check(batches):
        for pdf in batches:
            yield pd.DataFrame({"path": [p for p, content in zip(pdf["path"], pdf["content"]) if well_formed(content)]})

    feeds = files.where(F.col("path").rlike(rf"^{FUEL_ZONE}/[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}/{FUEL_MEMBER}$"))
    return feeds.select("path", "content").mapInPandas(check, "path string").agg(F.max("path")).first()[0]
