"""Session helpers: building a session, UTC time and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def shuffle_partitions_for(input_bytes: int, target_bytes: int = 256 << 20,
                           minimum: int = 8, maximum: int = 50000) -> int:
    """Shuffle partition count so that each partition holds about ``target_bytes``.

    With adaptive execution on, this is the upper bound that Spark coalesces
    down from at run time. Shuffles after partial aggregation are far smaller
    than the input, so the count is capped (``maximum``) to keep the shuffle
    map-by-reduce metadata bounded; 100 TB of input reaches the cap.
    """
    return min(maximum, max(minimum, -(-int(input_bytes) // int(target_bytes))))


def build_session(app_name: str = "roadlake", master: str | None = None,
                  conf: dict[str, str] | None = None,
                  input_bytes: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    ``input_bytes`` (the size of the largest input) sets
    ``spark.sql.shuffle.partitions`` through ``shuffle_partitions_for``
    unless ``conf`` sets it.
    """
    conf = dict(conf or {})
    if input_bytes and "spark.sql.shuffle.partitions" not in conf:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions_for(input_bytes))
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """All timestamps of the lake are UTC; text times are read as UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    On a cluster this is ``spark.checkpoint.dir`` (or the folder set with
    ``SparkContext.setCheckpointDir``), which every executor can reach. Only
    when neither is set, as in local tests, a fresh local folder is created
    and registered as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="roadlake-work-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the work root for one run of one job."""
    path = f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


#: Rows sent to a Python worker at once by steps that carry whole texts.
TEXT_BATCH_ROWS = 1000


def use_small_batches(spark: SparkSession) -> None:
    """Send at most ``TEXT_BATCH_ROWS`` rows to a Python worker at once.

    Spark's default of 10,000 rows makes a batch as large as a whole partition
    of texts, held by the executor and its Python worker alike. A smaller
    setting of the session stays.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= TEXT_BATCH_ROWS:
        spark.conf.set(key, str(TEXT_BATCH_ROWS))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers on every executor.

    Operators that run Python on executors (``mapInPandas``, pandas UDFs)
    call this once per application; the package is zipped and added with
    ``addPyFile`` so that workers import the same code as the driver.
    """
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="roadlake-pkg-"), "roadlake.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
