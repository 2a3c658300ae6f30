"""Landing downloads in the raw zone.

Accident files: the catalog names the resources, ``fetch_urls`` downloads
them on executors, and each successful download lands at
``gouv_accidents/<year>/<target file>``; when two resources name the same
target, the one listed last wins, as a later download would overwrite an
earlier one. Fuel archives land under a folder named for the run date, with
their XML members unpacked beside them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.operators import catalog
from roadlake.operators.raw_zone import expand_archives, normalized_path

log = logging.getLogger(__name__)

ACCIDENT_ZONE = "gouv_accidents"
FUEL_ZONE = "gouv_fuel"
FUEL_MEMBER = "PrixCarburants_instantane.xml"


def latest_usable_response(responses: DataFrame, dataset_id: str | None = None) -> DataFrame:
    """The newest usable response per dataset (or of one dataset)."""
    usable = catalog.parsed_responses(responses).where("usable")
    if dataset_id is not None:
        usable = usable.where(F.col("dataset_id") == dataset_id)
    latest = usable.groupBy("dataset_id").agg(
        F.max_by("response_id", F.struct("fetched_at", "response_id")).alias("response_id"))
    return responses.join(latest.select("response_id"), "response_id", "left_semi")


def planned_accident_downloads(responses: DataFrame, year: str = "2023",
                               dataset_id: str | None = None) -> DataFrame:
    """(dataset_id, response_id, target_name, url, pos): one download per target."""
    latest = latest_usable_response(responses, dataset_id)
    res = catalog.catalog_resources(latest)
    last = catalog.last_resource_per_target(catalog.matched_resources(res, year))
    return last.join(res.select("response_id", "dataset_id").distinct(), "response_id")


def accident_landing(fetched: DataFrame, year: str = "2023") -> DataFrame:
    """Object rows (object_key, content) for the successful downloads.

    ``fetched`` has dataset_id, target_name, status and content. Failed
    downloads land nothing.
    """
    ok = fetched.where((F.col("status") == 200) & F.col("content").isNotNull())
    key = F.concat_ws("/", F.lit(ACCIDENT_ZONE), F.lit(year), F.col("dataset_id"), F.col("target_name"))
    return ok.select(key.alias("object_key"), "content")


def download_completeness(fetched: DataFrame) -> DataFrame:
    """Per dataset: successful downloads, distinct targets, and all four present.

    A dataset of which every download failed has a row too, with zero counts.
    """
    ok = (F.col("status") == 200) & F.col("content").isNotNull()
    out = fetched.groupBy("dataset_id").agg(F.count(F.when(ok, 1)).alias("found_count"),
                                            F.countDistinct(F.when(ok, F.col("target_name"))).alias("distinct_targets"))
    return out.withColumn("complete", F.col("distinct_targets") == catalog.TARGET_COUNT)


def warn_if_incomplete(completeness: DataFrame, sample: int = 5) -> int:
    """Log incomplete datasets; returns how many there are.

    Only the count and a few examples reach the driver.
    """
    incomplete = completeness.where(~F.col("complete"))
    n = incomplete.count()
    for row in incomplete.orderBy("dataset_id").limit(sample).collect():
        log.warning("dataset %s: only %d of %d accident files downloaded", row.dataset_id,
                    row.distinct_targets, catalog.TARGET_COUNT)
    if n > sample:
        log.warning("%d more datasets with incomplete downloads", n - sample)
    return n


def fuel_archive_landing(archives: DataFrame, run_date: str | None = None) -> DataFrame:
    """Object rows for downloaded fuel archives and their XML members.

    ``archives`` has (path, content). Each archive lands at
    ``gouv_fuel/<run date>/<folder>/data.zip`` and its XML members beside it.
    The run date, unless given, is the date folder of the download's path, or
    else today. The folder is what the path has below that date; an archive
    named other than data.zip gets a folder of its own name. Unreadable
    archives land as they are, with no members.
    """
    p = normalized_path("path")
    dated = r"(?:^|.*?/)([0-9]{4}-[0-9]{2}-[0-9]{2})/(.*)"
    date_in_path = F.when(p.rlike(f"^{dated}$"), F.regexp_extract(p, dated, 1))
    run = F.lit(run_date) if run_date else F.coalesce(date_in_path, F.current_date().cast("string"))
    below = F.when(date_in_path.isNotNull(), F.regexp_extract(p, dated, 2)).otherwise(
        F.regexp_replace(p, f"^{FUEL_ZONE}/", ""))
    folder = F.regexp_replace(below, r"(?i)(^|/)data\.zip$|\.zip$", "")
    base = F.concat_ws("/", F.lit(FUEL_ZONE), run, F.when(folder != "", folder))
    zips = archives.select(p.alias("path"), "content", base.alias("base"))
    archive_rows = zips.select(F.concat_ws("/", "base", F.lit("data.zip")).alias("object_key"), "content")
    members = (expand_archives(zips.select("path", "content"))
               .where(F.col("error").isNull() & F.lower(F.col("member")).endswith(".xml"))
               .join(zips.select("path", "base"), "path")
               .select(F.concat_ws("/", "base", F.element_at(F.split("member", "/"), -1)).alias("object_key"),
                       "content"))
    return archive_rows.unionByName(members)
