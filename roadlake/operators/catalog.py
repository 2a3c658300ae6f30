"""Dataset catalog operators over raw API responses.

A catalog response is usable when its HTTP status is 200 and its body parses
as a JSON object. Bodies are parsed once into Spark's VARIANT type, which
keeps JSON types, so "not text" and "missing" can be told apart without a
Python parser.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlake.functions.text import normalize_text

# Keywords naming the four accident files, checked in this order; the first
# keyword found in the title or URL names the file the resource lands as.
TARGET_KEYWORDS = [
    ("carac", "caracteristiques.csv"),
    ("lieu", "lieux.csv"),
    ("veh", "vehicules.csv"),
    ("usager", "usagers.csv"),
]
TARGET_COUNT = len(TARGET_KEYWORDS)


def _json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def parsed_responses(responses: DataFrame) -> DataFrame:
    """Responses with the parsed body and a ``usable`` flag."""
    v = F.try_parse_json("body")
    return (responses.withColumn("doc", v)
            .withColumn("usable", F.coalesce((F.col("status") == 200)
                                             & F.startswith(_json_type(F.col("doc")), F.lit("OBJECT")),
                                             F.lit(False))))


def _text_field(elem: Column, name: str) -> Column:
    field = F.try_variant_get(elem, f"$.{name}", "variant")
    return F.when(_json_type(field) == "STRING", F.try_variant_get(elem, f"$.{name}", "string"))


def resources_array(doc: Column) -> Column:
    return F.try_variant_get(doc, "$.resources", "array<variant>")


def catalog_resources(responses: DataFrame) -> DataFrame:
    """One row per listed resource of every usable response, in list order."""
    usable = parsed_responses(responses).where("usable")
    exploded = usable.select("response_id", "dataset_id",
                             F.posexplode(resources_array(F.col("doc"))).alias("pos", "elem"))
    return exploded.select("response_id", "dataset_id", F.col("pos").cast("int").alias("pos"),
                           _text_field(F.col("elem"), "title").alias("title"),
                           _text_field(F.col("elem"), "url").alias("url"),
                           _text_field(F.col("elem"), "format").alias("format"))


def rejected_responses(responses: DataFrame) -> DataFrame:
    """The side output of catalog_resources: responses that were not usable."""
    return parsed_responses(responses).where(~F.col("usable")).drop("doc", "usable")


def target_name(title: Column, url: Column) -> Column:
    """First keyword found in the lower-cased title or the URL names the target."""
    t = normalize_text(title)
    expr = None
    for kw, target in TARGET_KEYWORDS:
        hit = F.contains(t, F.lit(kw)) | F.coalesce(F.contains(url, F.lit(kw)), F.lit(False))
        expr = F.when(hit, target) if expr is None else expr.when(hit, target)
    return expr


def is_csv(fmt: Column, url: Column) -> Column:
    return F.contains(normalize_text(fmt), F.lit("csv")) | F.endswith(url, F.lit(".csv"))


def matched_resources(resources: DataFrame, year: str = "2023") -> DataFrame:
    """Resources of the target year that are CSV files, with their target name."""
    t = normalize_text(F.col("title"))
    url = F.col("url")
    has_year = F.contains(t, F.lit(year)) | F.contains(url, F.lit(year))
    target = target_name(F.col("title"), url)
    return (resources.where(url.isNotNull())
            .where(has_year & is_csv(F.col("format"), url) & target.isNotNull())
            .select("response_id", "pos", "url", target.alias("target_name")))


def last_resource_per_target(matched: DataFrame) -> DataFrame:
    """The resource landed last per response and target (greatest position)."""
    return (matched.groupBy("response_id", "target_name")
            .agg(F.max_by("url", "pos").alias("url"), F.max("pos").alias("pos")))


def ingest_completeness(responses: DataFrame, matched: DataFrame) -> DataFrame:
    """Per usable response: matches, distinct targets, and whether all four are covered."""
    usable = parsed_responses(responses).where("usable").select("response_id")
    counts = matched.groupBy("response_id").agg(
        F.count(F.lit(1)).alias("found_count"),
        F.countDistinct("target_name").alias("distinct_targets"))
    out = usable.join(counts, "response_id", "left").select(
        "response_id",
        F.coalesce("found_count", F.lit(0)).cast("long").alias("found_count"),
        F.coalesce("distinct_targets", F.lit(0)).cast("long").alias("distinct_targets"))
    return out.withColumn("complete", F.col("distinct_targets") == TARGET_COUNT)


def _ordered_fetches(usable: DataFrame) -> DataFrame:
    """Usable fetches numbered per dataset by (fetched_at, response_id); only these keys are sorted, no documents."""
    w = Window.partitionBy("dataset_id").orderBy("fetched_at", "response_id")
    return usable.select("dataset_id", "response_id", "fetched_at").withColumn("idx", F.row_number().over(w))


def catalog_changes(responses: DataFrame) -> DataFrame:
    """URLs added to or removed from a dataset's catalog between consecutive fetches."""
    usable = parsed_responses(responses).where("usable")
    heads = _ordered_fetches(usable)
    urls = (usable.select("dataset_id", "response_id", F.explode(resources_array(F.col("doc"))).alias("elem"))
            .select("dataset_id", "response_id", _text_field(F.col("elem"), "url").alias("url"))
            .where(F.col("url").isNotNull()).distinct()
            .join(heads, ["dataset_id", "response_id"]).select("dataset_id", "idx", "url"))
    prev = urls.select("dataset_id", (F.col("idx") + 1).alias("idx"), "url")
    added = urls.join(prev, ["dataset_id", "idx", "url"], "left_anti").withColumn("change", F.lit("added"))
    removed = (prev.join(urls, ["dataset_id", "idx", "url"], "left_anti")
               .join(heads.select("dataset_id", "idx"), ["dataset_id", "idx"], "left_semi")
               .withColumn("change", F.lit("removed")))
    return (added.unionByName(removed).join(heads, ["dataset_id", "idx"])
            .select("dataset_id", "response_id", "fetched_at", "url", "change"))


def catalog_fetch_health(responses: DataFrame) -> DataFrame:
    """Per dataset: fetch counts, error statuses and the last usable description."""
    p = parsed_responses(responses)
    n_res = F.coalesce(F.size(resources_array(F.col("doc"))), F.lit(0))
    n_res = F.when(n_res < 0, 0).otherwise(n_res)
    order = F.struct("fetched_at", "response_id")
    return p.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count(F.when(F.col("usable"), 1)).alias("ok_fetches"),
        F.count(F.when(~F.col("usable"), 1)).alias("failed_fetches"),
        F.sort_array(F.collect_set(F.when(F.col("status") != 200, F.col("status")))).alias("error_statuses"),
        F.max(F.when(F.col("usable"), F.col("fetched_at"))).alias("last_ok_at"),
        F.max_by(F.when(F.col("usable"), n_res), F.when(F.col("usable"), order)).cast("int")
        .alias("last_resource_count"))


def resource_year_coverage(responses: DataFrame) -> DataFrame:
    """For each dataset's latest usable catalog: which files it offers per year.

    Candidate years are read from the text itself (every 20xx substring of the
    title or URL, overlapping ones included), so each resource only meets the
    years it mentions instead of a grid of all years.
    """
    usable = parsed_responses(responses).where("usable")
    latest = usable.groupBy("dataset_id").agg(
        F.max_by("doc", F.struct("fetched_at", "response_id")).alias("doc"))
    res = (latest.select("dataset_id", F.explode(resources_array(F.col("doc"))).alias("elem"))
           .select("dataset_id", _text_field(F.col("elem"), "title").alias("title"),
                   _text_field(F.col("elem"), "url").alias("url"),
                   _text_field(F.col("elem"), "format").alias("format"))
           .where(F.col("url").isNotNull()))
    t = normalize_text(F.col("title"))
    years_re = F.lit(r"(?=(20[0-9]{2}))")
    years = F.array_distinct(F.concat(F.regexp_extract_all(t, years_re, F.lit(1)),
                                      F.regexp_extract_all(F.col("url"), years_re, F.lit(1))))
    target = target_name(F.col("title"), F.col("url"))
    hits = (res.where(is_csv(F.col("format"), F.col("url")) & target.isNotNull())
            .select("dataset_id", target.alias("target"), F.explode(years).alias("year")))
    return hits.groupBy("dataset_id", F.col("year").cast("int").alias("year")).agg(
        *[F.max(F.col("target") == name).alias(f"has_{name.removesuffix('.csv')}")
          for _, name in TARGET_KEYWORDS])
