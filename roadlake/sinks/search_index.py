"""Full-refresh loading of a search index through its bulk API.

The index is dropped and recreated once on the driver, before any task runs;
documents are then sent per partition as bulk NDJSON with the department as
document id, so a retried task rewrites the same documents instead of adding
copies. Any item error fails the task. The transport is pluggable: an HTTP
transport for a real cluster, or any object with ``request(method, path,
body) -> (status, parsed JSON)``.
"""

from __future__ import annotations

import json
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_ES_TYPES = {
    T.StringType: "keyword", T.IntegerType: "integer", T.LongType: "long",
    T.FloatType: "float", T.DoubleType: "double", T.BooleanType: "boolean",
    T.TimestampType: "date", T.DateType: "date",
}


class IndexingError(RuntimeError):
    """The search index rejected a request or a document."""


class HttpTransport:
    """Plain HTTP/JSON transport (basic auth optional)."""

    def __init__(self, base_url: str, user: str | None = None, password: str | None = None,
                 timeout: float = 60.0):
        self.base_url = base_url.rstrip("/")
        self.user, self.password, self.timeout = user, password, timeout

    def request(self, method: str, path: str, body: str | None = None,
                content_type: str = "application/json"):
        req = urllib.request.Request(f"{self.base_url}/{path.lstrip('/')}", method=method,
                                     data=body.encode("utf-8") if body is not None else None)
        req.add_header("Content-Type", content_type)
        if self.user is not None:
            import base64
            token = base64.b64encode(f"{self.user}:{self.password}".encode()).decode()
            req.add_header("Authorization", f"Basic {token}")
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.status, json.loads(resp.read() or b"{}")
        except urllib.error.HTTPError as err:
            return err.code, json.loads(err.read() or b"{}")


def mapping_for(schema: T.StructType) -> dict:
    """Index mapping derived from the DataFrame schema, in column order."""
    props = {}
    for field in schema.fields:
        es_type = _ES_TYPES.get(type(field.dataType))
        if es_type is None:
            raise TypeError(f"no index type for column {field.name}: {field.dataType}")
        props[field.name] = {"type": es_type}
    return {"mappings": {"properties": props}}


def _bulk_sender(transport, index: str):
    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            lines = []
            for doc_id, doc in zip(pdf["_id"], pdf["_doc"]):
                lines.append(json.dumps({"index": {"_index": index, "_id": doc_id}}))
                lines.append(doc)
            status, reply = transport.request("POST", "_bulk", "\n".join(lines) + "\n",
                                              "application/x-ndjson")
            if status >= 300 or reply.get("errors"):
                raise IndexingError(f"bulk request rejected ({status}): {str(reply)[:500]}")
            yield pd.DataFrame({"sent": [len(pdf)]})
    return send


def load_index(documents: DataFrame, transport, index: str, id_column: str) -> int:
    """Drop, recreate and fill the index; returns the number of documents indexed."""
    status, reply = transport.request("DELETE", index)
    if status >= 300 and status != 404:
        raise IndexingError(f"could not delete index {index} ({status}): {reply}")
    status, reply = transport.request("PUT", index, json.dumps(mapping_for(documents.schema)))
    if status >= 300:
        raise IndexingError(f"could not create index {index} ({status}): {reply}")
    payload = documents.select(F.col(id_column).cast("string").alias("_id"),
                               F.to_json(F.struct(*documents.columns)).alias("_doc"))
    from roadlake.session import ship_package
    ship_package(documents.sparkSession)
    sent = payload.mapInPandas(_bulk_sender(transport, index), "sent long")
    total = sent.agg(F.sum("sent")).first()[0]
    return int(total or 0)


class FolderTransport:
    """Records every request as a JSON file in a folder; replies with success.

    Used to run the index load without a search server; the requests can be
    inspected afterwards. Each request gets its own file, so parallel tasks
    never write to the same file.
    """

    def __init__(self, folder: str):
        self.folder = folder

    def request(self, method: str, path: str, body: str | None = None,
                content_type: str = "application/json"):
        import os
        import uuid
        os.makedirs(self.folder, exist_ok=True)
        name = os.path.join(self.folder, f"{uuid.uuid4().hex}.json")
        with open(name, "w", encoding="utf-8") as fh:
            json.dump({"method": method, "path": path, "body": body}, fh)
        if method == "POST" and path.endswith("_bulk"):
            n = (body or "").count("\n") // 2
            return 200, {"errors": False, "items": [{"index": {"status": 201}}] * n}
        return 200, {"acknowledged": True}
