"""Named jobs over the input tables; each takes (spark, tables_dir) and covers its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.llm.byte_bpe import encode_and_decode, read_ranks
from roadlake.llm.contamination import find_contamination
from roadlake.llm.language_id import fit_language_model, identify_languages
from roadlake.llm.mixing import fair_schedule, word_count
from roadlake.llm.near_duplicates import near_duplicate_components
from roadlake.llm.nearest import nearest_neighbours
from roadlake.llm.page_text import extract_main_text
from roadlake.llm.quality import fit_quality_classifier, score_quality
from roadlake.llm.staging import in_fold, written
from roadlake.llm.toxicity import fit_toxicity_model, score_toxicity
from roadlake.llm.warc import read_archives, write_archives
from roadlake.session import new_run_dir
from roadlake.sources.tables import read_table

#: Payloads shorter than this are stored again rather than referred to.
LEAST_REVISITED_BYTES = 100


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to WARC archives, equal payloads once, and describe the records read back.

    Of pages with equal payloads the one with the smallest page_id is stored
    and the others revisit it. Rows that repeat that page_id are stored too.
    """
    pages = read_table(spark, tables_dir, "pages")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("payload_digest"))
    first = (rows.where(F.octet_length("payload") >= LEAST_REVISITED_BYTES).groupBy("payload_digest")
             .agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last"))
    revisits = F.coalesce(F.col("page_id") != F.col("first"), F.lit(False))
    name = F.lit("urn:page:")
    records = rows.join(first, "payload_digest", "left").select(
        F.concat(name, F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("record_id"),
        F.when(revisits, "revisit").otherwise("response").alias("record_type"), F.col("url").alias("target_uri"),
        F.when(revisits, F.concat(name, F.col("first").cast("string"))).alias("refers_to"), "payload_digest",
        F.octet_length("payload").cast("long").alias("payload_bytes"), F.when(~revisits, F.col("payload")).alias("payload"))
    path = new_run_dir(spark, "page-archives")
    write_archives(records, path)

    def page_id(column: str):
        return F.expr(f"try_cast(substr({column}, {len('urn:page:') + 1}) as bigint)")

    digest = F.coalesce(F.sha2("payload", 256), F.col("payload_digest"))
    return read_archives(spark, path).select(
        page_id("record_id").alias("page_id"), "payload_bytes", digest.alias("payload_digest"), "record_type",
        page_id("refers_to").alias("refers_to"), "target_uri")


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every vector whose id is divisible by 20."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document by a model that has not seen the labels of a held-out quarter."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = in_fold("doc_id", 4, 2)
    model = fit_toxicity_model(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return (score_toxicity(docs, model, "doc_id")
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document by a model that has not seen a held-out third."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = in_fold("doc_id", 3, 1)
    model = fit_language_model(docs.where(~held_out))
    return identify_languages(docs, model, "doc_id").select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", word_count("text").alias("words"))
    return (fair_schedule(written(docs, "document-sizes"), F.col("words"), "doc_id")
            .select("doc_id", "size", "source_size", "target", "taken"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return encode_and_decode(docs, read_ranks()).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles."""
    return near_duplicate_components(read_table(spark, tables_dir, "documents"), width=3, percent=85)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, with its source as the site and the source's languages as its parts."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = in_fold("doc_id", 4, 2)
    model = fit_quality_classifier(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return score_quality(docs, model, F.col("source"), F.col("lang"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    texts = extract_main_text(read_table(spark, tables_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document repeat ten successive words of a benchmark item, and of which items."""
    found = find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
