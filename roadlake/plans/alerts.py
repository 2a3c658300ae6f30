"""Jobs over the live accident topic.

The topic is consumed by a Structured Streaming ingest (exactly-once file
sink, checkpointed) into a lake table of parsed alerts; the reports below
read that table. Each run here consumes the topic from the earliest offset
into a fresh folder under the session's work root, so the result covers the
whole input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlake.session import new_run_dir, ship_package, use_utc
from roadlake.sources.tables import read_table, table_path, table_version
from roadlake.streaming import alerts as ops
from roadlake.streaming import jobs, minutes


_INGESTS: dict[tuple, str] = {}


def ingest_topic(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    """Consume the topic into (alerts table, unparsable table); returns their paths.

    The lake table and its checkpoint are kept per application and version of the input, so
    a later call resumes the same stream and only reads messages it has not
    seen yet; the table always covers the whole topic read so far.
    """
    use_utc(spark)
    ship_package(spark)
    key = (spark.sparkContext.applicationId, tables_dir.rstrip("/"),
           table_version(spark, table_path(tables_dir, "alert_messages")))
    run = _INGESTS.get(key) or new_run_dir(spark, "alert-ingest")
    table, bad = f"{run}/alerts", f"{run}/unparsable"
    stream = jobs.read_topic(spark, files_dir=tables_dir)
    for q in jobs.start_ingest(stream, table, bad, f"{run}/_checkpoints", available_now=True):
        q.awaitTermination()
    _INGESTS[key] = run
    return table, bad


def ingested_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    table, _ = ingest_topic(spark, tables_dir)
    return spark.read.parquet(table)


def ingest_alert_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed alerts of the topic, one row per valid (partition, offset)."""
    return ingested_alerts(spark, tables_dir).select(*ops.INGEST_COLUMNS)


_QUARANTINES: dict[tuple, str] = {}


def alert_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that cannot be used as alerts, with the reason (a streaming side output).

    Like the ingest, the quarantine table and its checkpoint are kept per
    application and input, so a later call only reads new messages.
    """
    use_utc(spark)
    ship_package(spark)
    key = (spark.sparkContext.applicationId, tables_dir.rstrip("/"),
           table_version(spark, table_path(tables_dir, "alert_messages")))
    run = _QUARANTINES.get(key) or new_run_dir(spark, "alert-quarantine")
    q = jobs.start_quarantine(jobs.read_topic(spark, files_dir=tables_dir), f"{run}/quarantine",
                              f"{run}/_checkpoint", available_now=True)
    q.awaitTermination()
    _QUARANTINES[key] = run
    return spark.read.parquet(f"{run}/quarantine")


def _merged_topic(spark: SparkSession, tables_dir: str) -> str:
    """Run the deduplicating stream over the ingested alerts; returns the folder of its tables.

    Its checkpoint lies beside that of the ingest, so a later call merges only new alerts.
    """
    table, _ = ingest_topic(spark, tables_dir)
    run = table.removesuffix("/alerts")
    alerts = spark.readStream.schema(spark.read.parquet(table).schema).parquet(table)
    jobs.start_dedupe(alerts, f"{run}/merged", f"{run}/_checkpoints/merged", available_now=True).awaitTermination()
    return f"{run}/merged"


def _minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.minute_counts(spark, _merged_topic(spark, tables_dir))


def dedupe_alert_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct message value: its first copy and the copy count."""
    return jobs.first_copies(spark, _merged_topic(spark, tables_dir)).select(
        "partition", "offset", "event_time", "city", "alert", "severity", "copies")


def late_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts that reached the topic more than an hour after they happened, from their side table."""
    return jobs.late_copies(spark, _merged_topic(spark, tables_dir))


def alert_counts_tumbling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On-time alerts per city in five-minute event-time windows."""
    return minutes.tumbling_counts(_minutes(spark, tables_dir))


def alert_sliding_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean severity per city over 15-minute windows sliding by 5 minutes."""
    return minutes.sliding_severity(_minutes(spark, tables_dir))


def alert_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-city bursts of alerts separated by more than ten quiet minutes."""
    return minutes.sessions(_minutes(spark, tables_dir))


def latest_alert_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's most recent alert, late alerts included."""
    return minutes.latest_per_city(_minutes(spark, tables_dir))


def alert_rate_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes where a city's alert count jumps above its previous hour."""
    return minutes.rate_anomalies(_minutes(spark, tables_dir))


def alert_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily alerts per city by severity level."""
    return minutes.daily_summary(_minutes(spark, tables_dir))


def alert_heavy_hitters_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities producing more than a tenth of an hour's alerts."""
    return minutes.heavy_hitters(_minutes(spark, tables_dir))


def alert_latency_percentiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery-delay percentiles per day over every ingested message."""
    return ops.alert_latency_percentiles(ingested_alerts(spark, tables_dir))


def topic_offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offsets, holes and broker times per topic partition."""
    use_utc(spark)
    return ops.topic_offset_ranges(read_table(spark, tables_dir, "alert_messages"))


TOPIC_OFFSET_RANGES_SQL = """
SELECT topic, partition, count(*) AS messages, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       min("timestamp") AT TIME ZONE 'UTC' AS first_time, max("timestamp") AT TIME ZONE 'UTC' AS last_time
FROM alert_messages GROUP BY 1, 2
"""


def publish_alert_messages(spark: SparkSession, tables_dir: str, topic: str = jobs.TOPIC) -> DataFrame:
    """Alert messages built from the events table, published and read back parsed.

    Without a broker the topic is a Parquet folder under the work root; the
    same function publishes to Kafka when given bootstrap servers.
    """
    use_utc(spark)
    run = new_run_dir(spark, "alert-publish")
    events = read_table(spark, tables_dir, "events")
    jobs.publish_alerts(ops.events_as_alerts(events), topic=topic, sink_format="parquet",
                        path=f"{run}/{topic}")
    return ops.parse_published(spark.read.parquet(f"{run}/{topic}"))


PUBLISH_ALERT_MESSAGES_SQL = """
SELECT epoch_us(ts) / 1e6 AS timestamp,
       CASE WHEN user_id IS NULL THEN NULL WHEN ((user_id % 3) + 3) % 3 = 0 THEN 'Paris'
            WHEN ((user_id % 3) + 3) % 3 = 1 THEN 'Lyon' ELSE 'Marseille' END AS city,
       'Accident Reported' AS alert, CAST(((event_id % 5) + 5) % 5 + 1 AS INTEGER) AS severity
FROM events
"""


def _alerts_cte() -> str:
    """DuckDB CTEs: i = ingested alerts, d = deduplicated, k = keyed with lateness."""
    return """m AS (
  SELECT partition, "offset", "timestamp" AT TIME ZONE 'UTC' AS broker_time, value,
         try(decode(value)) AS txt FROM alert_messages),
j AS (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS doc FROM m),
i AS (SELECT partition, "offset", broker_time,
        make_timestamp(CAST(round(CAST(json_extract(doc, '$.timestamp') AS DECIMAL(38,9)) * 1000000) AS BIGINT)) AS event_time,
        trim(json_extract_string(doc, '$.city')) AS city, json_extract_string(doc, '$.alert') AS alert,
        CASE WHEN json_type(doc, '$.severity') IN ('UBIGINT', 'BIGINT')
             THEN TRY_CAST(json_extract(doc, '$.severity') AS INTEGER) END AS severity, value
      FROM j WHERE doc IS NOT NULL AND json_type(doc, '$.timestamp') IN ('UBIGINT', 'BIGINT', 'DOUBLE')),
r AS (SELECT *, row_number() OVER (PARTITION BY value ORDER BY broker_time, partition, "offset") AS rn,
             count(*) OVER (PARTITION BY value) AS copies FROM i),
d AS (SELECT * EXCLUDE (rn) FROM r WHERE rn = 1),
k AS (SELECT *, lower(nfc_normalize(trim(city))) AS city_key,
             (epoch_us(broker_time) - epoch_us(event_time)) / 1e6 AS delay,
             CASE WHEN severity BETWEEN 1 AND 5 THEN severity END AS sev
      FROM d WHERE length(trim(city)) > 0),
ok AS (SELECT * FROM k WHERE delay <= 3600)"""


INGEST_ALERT_STREAM_SQL = f"""
WITH {_alerts_cte()}
SELECT partition, "offset", broker_time, event_time, city, alert, severity FROM i
"""

DEDUPE_ALERT_MESSAGES_SQL = f"""
WITH {_alerts_cte()}
SELECT partition, "offset", event_time, city, alert, severity, copies FROM d
"""

LATE_ALERTS_SQL = f"""
WITH {_alerts_cte()}
SELECT partition, "offset", city, event_time, broker_time,
       (epoch_us(broker_time) - epoch_us(event_time)) / 1e6 AS delay_seconds
FROM d WHERE (epoch_us(broker_time) - epoch_us(event_time)) / 1e6 > 3600
"""

ALERT_QUARANTINE_SQL = """
WITH m AS (SELECT partition, "offset", value, try(decode(value)) AS txt FROM alert_messages),
j AS (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS doc FROM m),
c AS (SELECT partition, "offset",
        CASE WHEN doc IS NULL THEN 'not_json'
             WHEN coalesce(json_type(doc, '$.timestamp') NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE'), true) THEN 'no_timestamp'
             WHEN coalesce(length(trim(json_extract_string(doc, '$.city'))) = 0, true) THEN 'no_city'
             WHEN coalesce(json_type(doc, '$.severity') NOT IN ('UBIGINT', 'BIGINT'), true)
               OR coalesce(NOT (TRY_CAST(json_extract(doc, '$.severity') AS BIGINT) BETWEEN 1 AND 5), true)
             THEN 'bad_severity' END AS reason,
        coalesce(txt, decode(value::BLOB)) AS value
      FROM j)
SELECT partition, "offset", reason, value FROM c WHERE reason IS NOT NULL
"""

ALERT_COUNTS_TUMBLING_SQL = f"""
WITH {_alerts_cte()}
SELECT city_key, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 5 MINUTE AS window_end,
       count(*) AS alerts, avg(sev) AS avg_severity, CAST(max(sev) AS INTEGER) AS max_severity
FROM ok GROUP BY 1, 2
"""

ALERT_SLIDING_SEVERITY_SQL = f"""
WITH {_alerts_cte()},
s AS (SELECT city_key, sev, time_bucket(INTERVAL 5 MINUTE, event_time) - INTERVAL (o) MINUTE AS window_start
      FROM ok, (VALUES (0), (5), (10)) AS t(o))
SELECT city_key, window_start, window_start + INTERVAL 15 MINUTE AS window_end,
       count(*) AS alerts, avg(sev) AS avg_severity
FROM s GROUP BY 1, 2
"""

ALERT_SESSIONS_SQL = f"""
WITH {_alerts_cte()},
g AS (SELECT *, CASE WHEN epoch_us(event_time) - epoch_us(lag(event_time) OVER (PARTITION BY city_key ORDER BY event_time))
                          <= 600000000 THEN 0 ELSE 1 END AS new FROM ok),
s AS (SELECT *, sum(new) OVER (PARTITION BY city_key ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT city_key, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS alerts, CAST(max(sev) AS INTEGER) AS max_severity
FROM s GROUP BY city_key, sid
"""

LATEST_ALERT_PER_CITY_SQL = f"""
WITH {_alerts_cte()},
r2 AS (SELECT *, row_number() OVER (PARTITION BY city_key ORDER BY event_time DESC, partition DESC, "offset" DESC) AS n FROM k)
SELECT city_key, event_time, alert, severity, partition, "offset" FROM r2 WHERE n = 1
"""

ALERT_DAILY_SUMMARY_SQL = f"""
WITH {_alerts_cte()}
SELECT CAST(event_time AS DATE) AS day, city_key,
       count(*) FILTER (WHERE severity = 1) AS severity_1, count(*) FILTER (WHERE severity = 2) AS severity_2,
       count(*) FILTER (WHERE severity = 3) AS severity_3, count(*) FILTER (WHERE severity = 4) AS severity_4,
       count(*) FILTER (WHERE severity = 5) AS severity_5,
       count(*) FILTER (WHERE severity IS NULL OR severity NOT BETWEEN 1 AND 5) AS other, count(*) AS total
FROM k GROUP BY 1, 2
"""

ALERT_HEAVY_HITTERS_APPROX_SQL = f"""
WITH {_alerts_cte()},
c AS (SELECT date_trunc('hour', event_time) AS hour_start, city_key, count(*) AS alerts_estimate FROM k GROUP BY 1, 2),
t AS (SELECT *, sum(alerts_estimate) OVER (PARTITION BY hour_start) AS n FROM c)
SELECT hour_start, city_key, alerts_estimate FROM t WHERE alerts_estimate > 0.1 * n
"""

ALERT_RATE_ANOMALIES_SQL = f"""
WITH {_alerts_cte()},
c AS (SELECT city_key, CAST(floor(epoch(event_time) / 60) AS BIGINT) AS m, count(*) AS c FROM ok GROUP BY 1, 2),
s AS (SELECT *, coalesce(sum(c) OVER w, 0) / 60.0 AS mean, coalesce(sum(c * c) OVER w, 0) / 60.0 AS sq
      FROM c WINDOW w AS (PARTITION BY city_key ORDER BY m RANGE BETWEEN 60 PRECEDING AND 1 PRECEDING))
SELECT city_key, make_timestamp(m * 60000000) AS minute_start, c AS alerts, mean AS baseline_mean,
       sqrt(greatest(0, sq - mean * mean)) AS baseline_std
FROM s WHERE c >= 3 AND c > mean + 3 * sqrt(greatest(0, sq - mean * mean))
"""
