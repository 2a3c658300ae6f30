"""Byte-for-byte file landing and mirroring through ``pyarrow.fs``.

Rows of ``(key, content)`` are written by executor tasks straight to the
destination filesystem (``s3://`` with an endpoint override for S3-compatible
stores, or a local/shared folder). Each object is written under a temporary
name and renamed, or sent as one S3 upload, so a reader never sees a partial
object; retried tasks simply overwrite the same key. Nothing is deleted.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from urllib.parse import urlparse

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlake.operators.raw_zone import object_key

MANIFEST_SCHEMA = T.StructType([
    T.StructField("object_key", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("md5", T.StringType()),
])


class DuplicateKeyError(RuntimeError):
    """Two input files map to the same object key."""


def _filesystem(dest: str, endpoint: str | None, region: str | None):
    from pyarrow import fs

    parsed = urlparse(dest)
    if parsed.scheme in ("s3", "s3a"):
        s3 = fs.S3FileSystem(endpoint_override=endpoint, region=region or "us-east-1")
        return s3, (parsed.netloc + parsed.path).rstrip("/"), False
    if parsed.scheme not in ("", "file"):
        # Other stores (hdfs, gs) by their own driver; an unknown scheme is an error.
        other, root = fs.FileSystem.from_uri(dest)
        return other, root.rstrip("/"), True
    root = parsed.path if parsed.scheme == "file" else dest
    return fs.LocalFileSystem(), root.rstrip("/"), True


def _writer(dest: str, endpoint: str | None, region: str | None):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, root, needs_rename = _filesystem(dest, endpoint, region)
        for pdf in batches:
            out = []
            for key, content in zip(pdf["object_key"], pdf["content"]):
                data = bytes(content) if content is not None else b""
                target = f"{root}/{key}"
                parent = target.rsplit("/", 1)[0]
                filesystem.create_dir(parent, recursive=True)
                tmp = f"{parent}/.tmp-{uuid.uuid4().hex}" if needs_rename else target
                with filesystem.open_output_stream(tmp) as stream:
                    stream.write(data)
                if needs_rename:
                    filesystem.move(tmp, target)
                out.append((key, len(data), hashlib.md5(data).hexdigest()))
            yield pd.DataFrame(out, columns=["object_key", "length", "md5"])
    return write


def put_objects(objects: DataFrame, dest: str, endpoint: str | None = None,
                region: str | None = None, distinct_keys: bool = False) -> DataFrame:
    """Write all ``(object_key, content)`` rows, then return the stored manifest.

    Fails before writing anything when two rows share a key, unless the caller
    knows that all keys are distinct.
    """
    dup = None if distinct_keys else objects.groupBy("object_key").count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"two files map to the key {dup[0]['object_key']!r}")
    from roadlake.session import new_run_dir, ship_package
    spark = objects.sparkSession
    ship_package(spark)
    manifest = f"{new_run_dir(spark, 'manifest')}/rows"
    objects.select("object_key", "content").mapInPandas(
        _writer(dest, endpoint, region), MANIFEST_SCHEMA).write.parquet(manifest)
    return spark.read.schema(MANIFEST_SCHEMA).parquet(manifest)


def mirror_raw_zone(raw_files: DataFrame, dest: str, endpoint: str | None = None,
                    region: str | None = None, prefix: str = "raw/") -> DataFrame:
    """Copy every raw file to ``<dest>/raw/<relative path>``; returns the manifest."""
    objects = raw_files.select(object_key("path", prefix).alias("object_key"), "content")
    return put_objects(objects, dest, endpoint, region)
