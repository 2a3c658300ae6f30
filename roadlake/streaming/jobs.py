"""Continuous jobs over the live accident topic.

Sources: the topic itself (Spark's Kafka source, ``startingOffsets=earliest``)
or, where no broker is reachable, a folder of Parquet files holding the same
record columns; new files become new micro-batches.

Sinks: Parquet file sinks, whose commit log gives exactly-once output across
stops and restarts, and ``foreachBatch`` for keyed tables that are replaced
per batch by an idempotent merge. Every query keeps its progress in its own
checkpoint folder, which must live in shared storage on a cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadlake.operators.merge import path_exists, read_if_exists, replace_table
from roadlake.sources.tables import is_folder
from roadlake.streaming import alerts as ops
from roadlake.streaming import minutes

TOPIC = "live_accidents"


def read_topic(spark: SparkSession, *, bootstrap_servers: str | None = None,
               topic: str = TOPIC, files_dir: str | None = None,
               file_name: str = "alert_messages.parquet",
               max_files_per_trigger: int | None = None,
               extra_options: dict[str, str] | None = None) -> DataFrame:
    """The topic as a stream of (key, value, topic, partition, offset, timestamp, ...)."""
    if bootstrap_servers:
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", bootstrap_servers)
                  .option("subscribe", topic)
                  .option("startingOffsets", "earliest"))
        for k, v in (extra_options or {}).items():
            reader = reader.option(k, v)
        return reader.load()
    if files_dir is None:
        raise ValueError("either bootstrap_servers or files_dir is required")
    table = f"{files_dir.rstrip('/')}/{file_name}"
    reader = spark.readStream.schema(spark.read.parquet(table).schema)
    if is_folder(spark, table):
        files_dir = table
    else:
        reader = reader.option("pathGlobFilter", file_name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(files_dir)


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def start_ingest(messages: DataFrame, table_path: str, quarantine_path: str,
                 checkpoint_dir: str, available_now: bool = False,
                 interval: str | None = None) -> list[StreamingQuery]:
    """Append parsed alerts and unparsable messages to two Parquet tables.

    Each output is its own query with its own checkpoint; the file sink's
    commit log makes a restarted query neither lose nor repeat a batch.
    """
    parsed = ops.parse_alert_messages(messages)
    bad = ops.unparsable_messages(messages)
    q1 = _trigger(parsed.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", f"{checkpoint_dir}/alerts"),
                  available_now, interval).start(table_path)
    q2 = _trigger(bad.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", f"{checkpoint_dir}/unparsable"),
                  available_now, interval).start(quarantine_path)
    return [q1, q2]


def start_quarantine(messages: DataFrame, quarantine_path: str, checkpoint_dir: str,
                     available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Side output: every message failing a check, with its reason."""
    out = ops.alert_quarantine(messages)
    return _trigger(out.writeStream.format("parquet").outputMode("append")
                    .option("checkpointLocation", checkpoint_dir),
                    available_now, interval).start(quarantine_path)


def start_latest_alert_upsert(alerts: DataFrame, table_path: str, checkpoint_dir: str,
                              available_now: bool = False,
                              interval: str | None = None) -> StreamingQuery:
    """Keep a keyed table of each city's latest alert, merged on every micro-batch.

    The merge takes the greater (event_time, partition, offset) per city, so
    a replayed batch or a late alert can never replace a newer row.
    """
    spark = alerts.sparkSession

    def upsert(batch: DataFrame, batch_id: int) -> None:
        latest = ops.latest_alert_per_city(ops.keyed_alerts(batch, on_time_only=False))
        current = read_if_exists(spark, table_path)
        rows = latest if current is None else current.unionByName(latest)
        merged = (rows.groupBy("city_key").agg(
            F.max_by(F.struct("event_time", "alert", "severity", "partition", "offset"),
                     F.struct("event_time", "partition", "offset")).alias("k"))
            .select("city_key", "k.*"))
        replace_table(merged, table_path)

    return _trigger(alerts.writeStream.foreachBatch(upsert)
                    .option("checkpointLocation", checkpoint_dir),
                    available_now, interval).start()


def publish_alerts(alerts: DataFrame, *, topic: str = TOPIC,
                   bootstrap_servers: str | None = None, sink_format: str = "kafka",
                   path: str | None = None, checkpoint_dir: str | None = None,
                   available_now: bool = False):
    """Publish keyless JSON alert messages, from a batch or a streaming input.

    Streaming input writes through a checkpointed query (at-least-once into
    Kafka, resuming after the last committed batch); batch input is one
    write. ``sink_format`` other than kafka writes the same records to files.
    """
    values = ops.alert_message_values(alerts)
    if sink_format == "kafka":
        values = values.withColumn("topic", F.lit(topic))
    if alerts.isStreaming:
        w = values.writeStream.format(sink_format).option("checkpointLocation", checkpoint_dir)
        if sink_format == "kafka":
            w = w.option("kafka.bootstrap.servers", bootstrap_servers)
        else:
            w = w.option("path", path)
        if available_now:
            w = w.trigger(availableNow=True)
        return w.start()
    w = values.write.format(sink_format)
    if sink_format == "kafka":
        w.option("kafka.bootstrap.servers", bootstrap_servers).save()
    else:
        w.mode("append").save(path)
    return None


_FIRST_COPIES = ("value binary, partition int, offset long, broker_time timestamp, event_time timestamp, city string, "
                 "alert string, severity int, copies long")
_LATE = "partition int, offset long, city string, event_time timestamp, broker_time timestamp, delay_seconds double"


def _current_days(spark: SparkSession, path: str, part: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows of one of the tables kept by ``start_dedupe``: each event day as its newest batch left it.

    Only those folders are read. With ``before``, later batches do not count.
    """
    schema = f"{schema}, batch long, event_day date"
    if not path_exists(spark, f"{path}/versions"):
        return spark.createDataFrame([], schema)
    versions = spark.read.schema("event_day date, batch long").parquet(f"{path}/versions")
    if before is not None:
        versions = versions.where(F.col("batch") < before)
    folder = F.concat_ws("/", "batch", "event_day")
    newest = versions.groupBy("event_day").agg(F.max("batch").alias("batch")).select(folder).collect()
    return spark.read.schema(schema).parquet(f"{path}/{part}").where(folder.isin([row[0] for row in newest]))


def first_copies(spark: SparkSession, table_path: str) -> DataFrame:
    """The first copy of every alert so far, and its copy count."""
    return _current_days(spark, table_path, "alerts", _FIRST_COPIES).drop("value", "batch", "event_day")


def late_copies(spark: SparkSession, table_path: str) -> DataFrame:
    """The side table of alerts that reached the topic too late for the windowed reports."""
    return _current_days(spark, table_path, "late", _LATE).drop("batch", "event_day")


def minute_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """Alerts per city and minute, the input of the reports in ``roadlake.streaming.minutes``."""
    return _current_days(spark, table_path, "minutes", minutes.MINUTES).drop("batch", "event_day")


def closed_windows(spark: SparkSession, table_path: str, width: str = "5 minutes") -> DataFrame:
    """Counts per city of the windows that no on-time alert can reach any more.

    These end at least an hour before the newest alert that the topic's slowest
    partition received. What alerts say about their own time closes nothing.
    """
    received = first_copies(spark, table_path).groupBy("partition").agg(F.max("broker_time").alias("until"))
    until = received.agg(F.min("until")).first()[0]
    last = F.lit(until).cast("timestamp") - F.make_dt_interval(secs=F.lit(ops.LATE_AFTER_SECONDS))
    return minutes.tumbling_counts(minute_counts(spark, table_path), width).where(F.col("window_end") <= last)


def start_dedupe(alerts: DataFrame, table_path: str, checkpoint_dir: str,
                 available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Keep one row per distinct message value, however late its copies arrive, and what is counted from them.

    Copies carry the same event time, so a micro-batch is merged only with the
    event days that it touches. Late alerts and the counts per minute of these
    days are written with them. New versions stand under the batch's number and
    older ones stay: a batch that is replayed starts from the same versions and
    writes the same rows again. Readers see a version once all its tables are
    complete. No watermark is involved, so neither very late nor future-dated
    alerts cost any others, and memory does not grow with the topic.
    """
    spark = alerts.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        new = (batch.withColumn("copies", F.lit(1).cast("long"))
               .withColumn("event_day", F.to_date("event_time")))
        days = [row.event_day for row in new.select("event_day").distinct().collect()]
        if not days:
            return

        def write(rows: DataFrame, part: str) -> None:
            rows.write.mode("overwrite").partitionBy("event_day").parquet(f"{table_path}/{part}/batch={batch_id}")

        stored = _current_days(spark, table_path, "alerts", _FIRST_COPIES, before=batch_id)
        rows = new.unionByName(stored.where(F.col("event_day").isin(days)).drop("batch"))
        keep = F.struct("partition", "offset", "broker_time", "event_time", "city", "alert", "severity")
        write(rows.groupBy("event_day", "value")
              .agg(F.min_by(keep, F.struct("broker_time", "partition", "offset")).alias("k"),
                   F.sum("copies").alias("copies"))
              .select("event_day", "value", "k.*", "copies"), "alerts")
        merged = spark.read.schema(f"{_FIRST_COPIES}, event_day date").parquet(f"{table_path}/alerts/batch={batch_id}")
        write(ops.late_alerts(merged).withColumn("event_day", F.to_date("event_time")), "late")
        write(minutes.per_minute(merged).withColumn("event_day", F.to_date("minute")), "minutes")
        (spark.createDataFrame([(day,) for day in days], "event_day date").coalesce(1)
         .write.mode("overwrite").parquet(f"{table_path}/versions/batch={batch_id}"))

    return _trigger(alerts.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir),
                    available_now, interval).start()
