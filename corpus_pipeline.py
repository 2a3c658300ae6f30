"""From raw documents to tokens: filter, deduplicate, mix and encode a text corpus.

Each stage takes (spark, docs, tables_dir) and returns what it keeps, with the
columns of documents; the last one returns tokens. ``run`` writes every stage's
result to the shared work folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.llm.byte_bpe import encode_and_decode, read_ranks
from roadlake.llm.language_id import fit_language_model, keep_identified
from roadlake.llm.mixing import mix_documents
from roadlake.llm.near_duplicates import drop_near_duplicates
from roadlake.llm.staging import written
from roadlake.llm.toxicity import drop_toxic, fit_toxicity_model
from roadlake.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a model fitted on the labelled ones finds toxic."""
    return drop_toxic(docs, fit_toxicity_model(docs, read_table(spark, tables_dir, "labels")))


def with_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return keep_identified(docs, fit_language_model(docs))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return drop_near_duplicates(docs, width=5, percent=80)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return mix_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    rows = docs.select("doc_id", "source", "lang", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("digest"), "text")
    return encode_and_decode(rows, read_ranks()).select(
        "doc_id", "source", "lang", "token_ids", F.size("token_ids").alias("n_tokens"),
        (F.sha2(F.col("decoded").cast("binary"), 256) == F.col("digest")).alias("round_trip"))


STAGES = [
    ("toxicity", without_toxic),
    ("language", with_language),
    ("near_duplicates", without_near_duplicates),
    ("mixing", mixed),
    ("tokens", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table, one after another."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
