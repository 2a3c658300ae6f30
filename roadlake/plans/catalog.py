"""Catalog jobs over raw dataset-description responses."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.operators import catalog as ops
from roadlake.session import use_utc
from roadlake.sources.tables import read_table

log = logging.getLogger(__name__)


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "catalog_responses")


def catalog_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per resource listed by each usable catalog response."""
    return ops.catalog_resources(_responses(spark, tables_dir))


def matched_resources(spark: SparkSession, tables_dir: str, year: str = "2023") -> DataFrame:
    """Resources of the year that are CSV files, with the file each lands as."""
    return ops.matched_resources(catalog_resources(spark, tables_dir), year)


def last_resource_per_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per response and target file, the resource that would be landed last."""
    return ops.last_resource_per_target(matched_resources(spark, tables_dir))


def ingest_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per usable response: files found, distinct targets, completeness."""
    responses = _responses(spark, tables_dir)
    return ops.ingest_completeness(responses, ops.matched_resources(ops.catalog_resources(responses)))


def catalog_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resources added or removed between consecutive usable fetches."""
    return ops.catalog_changes(_responses(spark, tables_dir))


def catalog_fetch_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch failures and the last usable description per dataset."""
    return ops.catalog_fetch_health(_responses(spark, tables_dir))


def resource_year_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which accident files each dataset's latest catalog offers per year."""
    return ops.resource_year_coverage(_responses(spark, tables_dir))


def ingest_accident_files(spark: SparkSession, responses: DataFrame, fetch, raw_root: str,
                          year: str = "2023", dataset_id: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Catalog to landed accident CSV files; returns (manifest, completeness).

    ``fetch`` turns the planned downloads (a ``url`` column) into rows with
    ``status`` and ``content``, e.g. ``lambda d: sources.http.fetch_urls(d)``
    joined back on url; the fetched rows are persisted because the landing
    and the completeness report both read them.
    """
    from pyspark import StorageLevel

    from roadlake.operators import ingest
    from roadlake.sinks.object_store import put_objects

    use_utc(spark)
    planned = ingest.planned_accident_downloads(responses, year, dataset_id)
    fetched = fetch(planned).persist(StorageLevel.MEMORY_AND_DISK)
    completeness = ingest.download_completeness(fetched)
    ingest.warn_if_incomplete(completeness)
    manifest = put_objects(ingest.accident_landing(fetched, year), raw_root)
    return manifest, completeness


def http_fetch(planned: DataFrame) -> DataFrame:
    """Download the planned URLs, spread over all executors (status 200 rows carry content)."""
    from roadlake.sources.http import fetch_urls
    got = fetch_urls(planned.select("url").distinct(), parallelism=planned.sparkSession.sparkContext.defaultParallelism)
    return planned.join(got, "url")


_RESOURCES_CTE = """r AS (
  SELECT response_id, dataset_id, body FROM catalog_responses
  WHERE status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'),
a AS (SELECT response_id, dataset_id, json_extract(body, '$.resources') AS res FROM r
      WHERE json_type(body, '$.resources') = 'ARRAY'),
e AS (SELECT response_id, dataset_id, unnest(range(CAST(json_array_length(res) AS BIGINT))) AS pos, res FROM a),
cr AS (SELECT response_id, dataset_id, CAST(pos AS INTEGER) AS pos,
         CASE WHEN json_type(res, '$[' || pos || '].title') = 'VARCHAR'
              THEN json_extract_string(res, '$[' || pos || '].title') END AS title,
         CASE WHEN json_type(res, '$[' || pos || '].url') = 'VARCHAR'
              THEN json_extract_string(res, '$[' || pos || '].url') END AS url,
         CASE WHEN json_type(res, '$[' || pos || '].format') = 'VARCHAR'
              THEN json_extract_string(res, '$[' || pos || '].format') END AS format
       FROM e),
mr AS (SELECT response_id, pos, url,
         CASE WHEN contains(lower(coalesce(title, '')), 'carac') OR contains(url, 'carac') THEN 'caracteristiques.csv'
              WHEN contains(lower(coalesce(title, '')), 'lieu') OR contains(url, 'lieu') THEN 'lieux.csv'
              WHEN contains(lower(coalesce(title, '')), 'veh') OR contains(url, 'veh') THEN 'vehicules.csv'
              WHEN contains(lower(coalesce(title, '')), 'usager') OR contains(url, 'usager') THEN 'usagers.csv'
         END AS target_name
       FROM cr
       WHERE url IS NOT NULL
         AND (contains(lower(coalesce(title, '')), '2023') OR contains(url, '2023'))
         AND (contains(lower(coalesce(format, '')), 'csv') OR ends_with(url, '.csv')))"""

CATALOG_RESOURCES_SQL = f"""
WITH {_RESOURCES_CTE}
SELECT response_id, dataset_id, pos, title, url, format FROM cr
"""

MATCHED_RESOURCES_SQL = f"""
WITH {_RESOURCES_CTE}
SELECT response_id, pos, url, target_name FROM mr WHERE target_name IS NOT NULL
"""

LAST_RESOURCE_PER_TARGET_SQL = f"""
WITH {_RESOURCES_CTE}
SELECT response_id, target_name, arg_max(url, pos) AS url, max(pos) AS pos
FROM mr WHERE target_name IS NOT NULL GROUP BY 1, 2
"""

INGEST_COMPLETENESS_SQL = f"""
WITH {_RESOURCES_CTE},
m AS (SELECT response_id, count(*) AS found_count, count(DISTINCT target_name) AS distinct_targets
      FROM mr WHERE target_name IS NOT NULL GROUP BY 1)
SELECT r.response_id, coalesce(found_count, 0) AS found_count, coalesce(distinct_targets, 0) AS distinct_targets,
       coalesce(distinct_targets, 0) = 4 AS complete
FROM r LEFT JOIN m ON r.response_id = m.response_id
"""


def catalog_resources_job(responses: DataFrame) -> tuple[DataFrame, int]:
    """Resources of every usable response, plus the number of rejected responses.

    Rejected means a status other than 200 or a body that is not a JSON
    object; the count is the side output of the expansion.
    """
    rejected = ops.rejected_responses(responses).count()
    if rejected:
        log.info("catalog: %d responses were not usable (non-200 or not a JSON object)", rejected)
    return ops.catalog_resources(responses), rejected


def ingest_completeness_job(responses: DataFrame, year: str = "2023") -> DataFrame:
    """Completeness per usable response, warning about incomplete ones.

    Only the number of incomplete responses and a few of their ids reach the
    driver for the warning.
    """
    result = ops.ingest_completeness(responses, ops.matched_resources(ops.catalog_resources(responses), year))
    result = result.persist()
    incomplete = result.where(~F.col("complete"))
    n = incomplete.count()
    if n:
        sample = [r.response_id for r in incomplete.orderBy("response_id").limit(5).collect()]
        log.warning("%d catalog responses do not cover all %d accident files (e.g. %s)",
                    n, ops.TARGET_COUNT, sample)
    return result
