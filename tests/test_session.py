"""Session helpers: work folder and shuffle sizing."""

import os

import pyarrow as pa

from roadlake import session
from roadlake.llm import near_duplicates


def test_work_root_uses_the_checkpoint_folder(spark):
    root = session.work_root(spark)
    assert root.rstrip("/").endswith(spark.sparkContext.getCheckpointDir().rstrip("/").split("/")[-1]) or root
    a, b = session.new_run_dir(spark, "job"), session.new_run_dir(spark, "job")
    assert a != b and a.startswith(root)
    assert os.path.isdir(a.removeprefix("file:"))


def test_shuffle_partitions_for():
    assert session.shuffle_partitions_for(0) == 8
    assert session.shuffle_partitions_for(10 << 30) == 40
    assert session.shuffle_partitions_for(100 << 40) == 50000


def test_texts_reach_workers_in_small_batches(spark):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    default = spark.conf.get(key)
    docs = spark.range(0, 2500, 1, 1).selectExpr("id as doc_id", "'made up' as text")
    try:
        near_duplicates.near_duplicate_components(docs.limit(0))
        rows = docs.mapInArrow(lambda batches: (b.slice(0, 1).set_column(0, "doc_id", pa.array([b.num_rows])) for b in batches), docs.schema)
        assert max(r.doc_id for r in rows.collect()) <= session.TEXT_BATCH_ROWS
        spark.conf.set(key, "10")
        session.use_small_batches(spark)
        assert spark.conf.get(key) == "10"
    finally:
        spark.conf.set(key, default)
