"""Document quality by hierarchical empirical Bayes.

A classifier over a few text statistics gives each document's own evidence. Its
probabilities are averaged per host and per path of the host, and each mean is
shrunk toward the level above (path to host, host to all documents) as if it
came with some extra documents of that level; how many is estimated from the
spread between the groups. The path's posterior then replaces the classifier's
prior, so documents of poor sites need better evidence.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake.llm.staging import bounded_sample, written, written_apart

STATISTICS = ("symbols", "capitals", "distinct_words", "repeated_words", "short_lines", "log_words")


def text_statistics(text: str) -> list[Column]:
    """The columns ``STATISTICS`` of a whole text; a null text counts as empty."""
    whole = F.coalesce(text, F.lit(""))
    words = F.split(F.lower(whole), r"\s+")
    count = F.greatest(F.size(words), F.lit(1))
    per_char = F.lit(1.0) / F.greatest(F.length(whole), F.lit(1))
    values = (F.regexp_count(whole, F.lit(r"[^\p{L}\p{N}\s.,;:'()-]")) * per_char,
              F.regexp_count(whole, F.lit(r"\p{Lu}")) * per_char,
              F.size(F.array_distinct(words)) / count,
              F.regexp_count(whole, F.lit(r"(?<=^|\s)(\S+)\s+\1(?=\s|$)")) / count,
              F.regexp_count(whole, F.lit(r"\n")) / count, F.log1p(count))
    return [F.coalesce(value.cast("double"), F.lit(0.0)).alias(name) for name, value in zip(STATISTICS, values)]


def fit_quality_classifier(docs: DataFrame, labels: DataFrame, rows: int = 10000) -> RandomForestClassificationModel | None:
    """Learn from the texts that ``labels`` (doc_id, quality 0/1) marks, at most ``rows`` of them.

    None when they show fewer than two classes.
    """
    marks = bounded_sample(labels.where("quality in (0, 1) and doc_id is not null")
                           .groupBy("doc_id").agg(F.min("quality").alias("quality")), "doc_id", rows)
    sample = written_apart(docs.select("doc_id", "text").join(F.broadcast(marks), "doc_id")
                     .select(F.col("quality").cast("double").alias("quality"), *text_statistics("text")), "quality-sample")
    if sample.select("quality").distinct().count() < 2:
        return None
    points = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(sample).coalesce(4)
    return RandomForestClassifier(labelCol="quality", numTrees=20, maxDepth=6, seed=1).fit(points)


def _shrunk(groups: DataFrame, parent: Column) -> Column:
    """Group means pulled toward ``parent`` by the estimated strength of the level above."""
    return (F.col("total") + F.col("strength") * parent) / (F.col("n") + F.col("strength"))


def _strength(groups: DataFrame) -> float:
    """Prior documents per group, by the method of moments for a beta distribution of group means."""
    mean = F.sum("total") / F.sum("n")
    row = groups.agg(mean.alias("m"), (F.sum(F.col("total") * F.col("total") / F.col("n")) / F.sum("n")).alias("square"),
                     F.sum("squares").alias("squares"), F.sum("n").alias("n"), F.count(F.lit(1)).alias("groups")).first()
    if not row.groups or not row.n:
        return 1.0
    within = max(row.squares / row.n - row.square, 0.0)
    between = max(row.square - row.m ** 2 - within * (row.groups - 1) / row.n, 1e-6)
    return min(max(within / between, 1.0), 1e6)


def score_quality(docs: DataFrame, model: RandomForestClassificationModel | None, host: Column, path: Column,
                  threshold: float = 0.2) -> DataFrame:
    """doc_id, evidence, site_prior, score (0 to 1) and kept for every row of ``docs``.

    ``path`` is a part of ``host``; nulls are groups of their own. Without a
    model all evidence is 0.5.
    """
    rows = docs.select("doc_id", host.alias("host"), path.alias("path"), *text_statistics("text"))
    if model is None:
        rows = rows.select("doc_id", "host", "path", F.lit(0.5).alias("evidence"))
    else:
        rows = model.transform(VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(rows)).select(
            "doc_id", "host", "path", F.least(F.greatest(vector_to_array("probability")[1], F.lit(0.01)), F.lit(0.99)).alias("evidence"))
    rows = written(rows, "quality-evidence")
    paths = written(rows.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"), F.sum("evidence").alias("total"),
                                                     F.sum(F.col("evidence") ** 2).alias("squares")), "quality-paths")
    hosts = paths.groupBy("host").agg(*(F.sum(c).alias(c) for c in ("n", "total", "squares")))
    overall = paths.agg((F.sum("total") / F.sum("n")).alias("m")).first().m or 0.5
    host_means = (hosts.withColumn("strength", F.lit(_strength(hosts)))
                  .select(F.col("host").alias("of_host"), _shrunk(hosts, F.lit(overall)).alias("host_mean")))
    priors = (paths.withColumn("strength", F.lit(_strength(paths)))
              .join(host_means, F.col("host").eqNullSafe(F.col("of_host")))
              .select("of_host", F.col("path").alias("of_path"), _shrunk(paths, F.col("host_mean")).alias("site_prior")))

    def odds(p: Column) -> Column:
        return p / (1 - p)

    posterior = odds(F.col("evidence")) * odds(F.col("site_prior")) / F.lit(overall / (1 - overall))
    return (rows.join(priors, F.col("host").eqNullSafe(F.col("of_host")) & F.col("path").eqNullSafe(F.col("of_path")))
            .withColumn("score", posterior / (1 + posterior))
            .select("doc_id", "evidence", "site_prior", "score", (F.col("score") >= threshold).alias("kept")))
