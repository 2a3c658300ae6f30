"""Alert messages of the live accident topic: parsing, checks and reports.

Every transformation here is written once over a DataFrame with the topic
record columns (``value``, ``partition``, ``offset``, ``timestamp``) and
works the same on a batch read of a lake table and on ``readStream``. The
JSON value is parsed into Spark's VARIANT type, which keeps JSON types, so
a numeric timestamp or an integer severity is checked on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlake.functions.text import city_key

ALERT_TEXT = "Accident Reported"
LATE_AFTER_SECONDS = 3600
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
NUMBER_PREFIXES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE", "DECIMAL")


def _jtype(doc: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(doc, path, "variant"))


NUMBER_TYPE_PATTERN = "^(" + "|".join(NUMBER_PREFIXES) + ")"


def _is_number(t: Column) -> Column:
    """True when a JSON value's type name is numeric (one regex per value)."""
    return F.coalesce(F.regexp_like(t, F.lit(NUMBER_TYPE_PATTERN)), F.lit(False))


def _parsed_doc(value: str | Column = "value") -> Column:
    """The message value parsed as JSON (VARIANT); null unless valid UTF-8 JSON."""
    text = (F.col(value) if isinstance(value, str) else value).cast("string")
    return F.when(F.is_valid_utf8(text), F.try_parse_json(text))


def _usable(doc: Column) -> Column:
    """A JSON object with a numeric timestamp of the years 1 to 9999.

    A field has a type only in an object.
    """
    seconds = F.try_variant_get(doc, "$.timestamp", "double")
    return _is_number(_jtype(doc, "$.timestamp")) & F.coalesce(seconds.between(-62135596800, 253402300799), F.lit(False))


def decoded_value(value: str | Column = "value") -> Column:
    """Value bytes as text, invalid UTF-8 replaced by U+FFFD."""
    c = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(c.cast("string"))


def with_checks(messages: DataFrame) -> DataFrame:
    """Adds the parsed document and the first failed check (``_reason``)."""
    df = messages.withColumn("_doc", _parsed_doc())
    d = F.col("_doc")
    is_object = F.coalesce(F.startswith(F.schema_of_variant(d), F.lit("OBJECT")), F.lit(False))
    city = F.try_variant_get(d, "$.city", "string")
    sev_type = _jtype(d, "$.severity")
    sev = F.try_variant_get(d, "$.severity", "bigint")
    reason = (F.when(~is_object, "not_json")
              .when(~_usable(d), "no_timestamp")
              .when(F.coalesce(F.length(F.trim(city)) == 0, F.lit(True)), "no_city")
              .when(~F.coalesce(sev_type.isin(*INTEGER_TYPES), F.lit(False))
                    | ~F.coalesce(sev.between(1, 5), F.lit(False)), "bad_severity"))
    return df.withColumn("_reason", reason)


def event_time(doc: Column) -> Column:
    """JSON epoch seconds as a UTC timestamp, rounded to the microsecond."""
    secs = F.try_variant_get(doc, "$.timestamp", "decimal(38,9)")
    return F.timestamp_micros(F.round(secs * 1000000).cast("long"))


def parse_alert_messages(messages: DataFrame) -> DataFrame:
    """Parsed alerts: one row per message with a JSON object and a numeric timestamp.

    Keeps ``value`` so that resent copies (same bytes) can be recognised.
    The row filter needs only the timestamp's JSON type; the fields are then
    read from one parsed document per row.
    """
    d = F.col("_doc")
    sev_int = F.when(F.coalesce(_jtype(d, "$.severity").isin(*INTEGER_TYPES), F.lit(False)),
                     F.try_variant_get(d, "$.severity", "int"))
    return (messages.where(_usable(_parsed_doc()))
            .withColumn("_doc", _parsed_doc())
            .select("partition", "offset", F.col("timestamp").alias("broker_time"),
                    event_time(d).alias("event_time"),
                    F.trim(F.try_variant_get(d, "$.city", "string")).alias("city"),
                    F.try_variant_get(d, "$.alert", "string").alias("alert"),
                    sev_int.alias("severity"), "value"))


def unparsable_messages(messages: DataFrame) -> DataFrame:
    """Messages the ingest cannot use: no JSON object or no numeric timestamp."""
    return messages.where(~_usable(_parsed_doc())).select("partition", "offset", "value")


def alert_quarantine(messages: DataFrame) -> DataFrame:
    """Messages failing a check, with the first failed reason and the decoded text."""
    return (with_checks(messages).where(F.col("_reason").isNotNull())
            .select("partition", "offset", F.col("_reason").alias("reason"),
                    decoded_value().alias("value")))


INGEST_COLUMNS = ["partition", "offset", "broker_time", "event_time", "city", "alert", "severity"]


def delay_seconds(broker: Column, event: Column) -> Column:
    return (F.unix_micros(broker) - F.unix_micros(event)) / 1e6


def dedupe_alerts(alerts: DataFrame) -> DataFrame:
    """One row per distinct value: the earliest copy and the number of copies.

    Earliest means smallest (broker_time, partition, offset). ``min_by`` is an
    aggregate, so copies are reduced map-side before the shuffle.
    """
    order = F.struct("broker_time", "partition", "offset")
    keep = F.struct("partition", "offset", "broker_time", "event_time", "city", "alert", "severity")
    return (alerts.groupBy("value")
            .agg(F.min_by(keep, order).alias("k"), F.count(F.lit(1)).alias("copies"))
            .select("k.*", "copies"))


def late_alerts(deduped: DataFrame, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    d = delay_seconds(F.col("broker_time"), F.col("event_time"))
    return (deduped.withColumn("delay_seconds", d).where(F.col("delay_seconds") > late_after)
            .select("partition", "offset", "city", "event_time", "broker_time", "delay_seconds"))


def keyed_alerts(deduped: DataFrame, on_time_only: bool,
                 late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Deduplicated alerts with a non-blank city and their ``city_key``."""
    df = deduped.withColumn("city_key", city_key(F.col("city"))).where(F.col("city_key").isNotNull())
    if on_time_only:
        df = df.where(delay_seconds(F.col("broker_time"), F.col("event_time")) <= late_after)
    return df


def valid_severity(c: str = "severity") -> Column:
    return F.when(F.col(c).between(1, 5), F.col(c))


def alert_sessions(keyed: DataFrame, gap_minutes: int = 10, bucket: str = "1 hour") -> DataFrame:
    """Bursts of alerts per city separated by more than ``gap_minutes`` of quiet.

    Two phases keep a hot city from landing in one task: sessions are first
    built inside (city, time bucket) groups, then the per-bucket fragments,
    far fewer than alerts, are chained across bucket edges per city.
    """
    gap_us = gap_minutes * 60 * 1000000
    b = F.window("event_time", bucket).start
    frag_w = Window.partitionBy("city_key", "bucket").orderBy("event_time")
    ev = keyed.select("city_key", "event_time", valid_severity().alias("sev"), b.alias("bucket"))
    ev = ev.withColumn("new", F.coalesce(
        F.unix_micros("event_time") - F.unix_micros(F.lag("event_time").over(frag_w)) > gap_us,
        F.lit(True)))
    ev = ev.withColumn("frag", F.sum(F.col("new").cast("int")).over(
        frag_w.rowsBetween(Window.unboundedPreceding, 0)))
    frags = ev.groupBy("city_key", "bucket", "frag").agg(
        F.min("event_time").alias("s"), F.max("event_time").alias("e"),
        F.count(F.lit(1)).alias("n"), F.max("sev").alias("m"))
    return chained_sessions(frags, gap_minutes)


def chained_sessions(frags: DataFrame, gap_minutes: int) -> DataFrame:
    """Sessions from parts of them: (city_key, s, e, n, m) with first and last time, alerts and highest severity."""
    gap_us = gap_minutes * 60 * 1000000
    city_w = Window.partitionBy("city_key").orderBy("s")
    frags = frags.withColumn("new", F.coalesce(
        F.unix_micros("s") - F.unix_micros(F.lag("e").over(city_w)) > gap_us, F.lit(True)))
    frags = frags.withColumn("sid", F.sum(F.col("new").cast("int")).over(
        city_w.rowsBetween(Window.unboundedPreceding, 0)))
    return frags.groupBy("city_key", "sid").agg(
        F.min("s").alias("session_start"), F.max("e").alias("session_end"),
        F.sum("n").alias("alerts"), F.max("m").alias("max_severity")).drop("sid")


def latest_alert_per_city(keyed: DataFrame) -> DataFrame:
    """Each city's most recent alert (greatest event_time, then partition, offset)."""
    order = F.struct("event_time", "partition", "offset")
    keep = F.struct("event_time", "alert", "severity", "partition", "offset")
    return (keyed.groupBy("city_key").agg(F.max_by(keep, order).alias("k"))
            .select("city_key", "k.*"))


def alert_latency_percentiles(alerts: DataFrame, accuracy: int = 10000) -> DataFrame:
    d = delay_seconds(F.col("broker_time"), F.col("event_time"))
    return (alerts.withColumn("delay", d).groupBy(F.to_date("broker_time").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.percentile_approx("delay", 0.5, accuracy).alias("p50"),
        F.percentile_approx("delay", 0.95, accuracy).alias("p95"),
        F.percentile_approx("delay", 0.99, accuracy).alias("p99"),
        F.max("delay").alias("max_delay")))


def topic_offset_ranges(messages: DataFrame) -> DataFrame:
    return (messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"), F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"), F.countDistinct("offset").alias("d"),
        F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"))
        .select("topic", "partition", "messages", "min_offset", "max_offset",
                (F.col("max_offset") - F.col("min_offset") + 1 - F.col("d")).alias("missing"),
                "first_time", "last_time"))


# --- Producing alert messages -----------------------------------------------

CITIES = ("Paris", "Lyon", "Marseille")


def events_as_alerts(events: DataFrame) -> DataFrame:
    """Stand-in accident events from a generic event table.

    Event time is ``ts`` read as UTC; the city is chosen by user id and the
    severity by event id, so the same events always give the same alerts.
    """
    uid = F.col("user_id")
    city = (F.when(uid.isNull(), F.lit(None).cast("string"))
            .when(F.pmod(uid, F.lit(3)) == 0, CITIES[0])
            .when(F.pmod(uid, F.lit(3)) == 1, CITIES[1]).otherwise(CITIES[2]))
    return events.select(F.col("ts").cast("timestamp").alias("event_time"), city.alias("city"),
                         (F.pmod(F.col("event_id"), F.lit(5)) + 1).cast("int").alias("severity"))


def alert_message_values(alerts: DataFrame) -> DataFrame:
    """Keyless topic records: ``value`` is UTF-8 JSON of the alert."""
    body = F.struct((F.unix_micros("event_time") / 1e6).alias("timestamp"), F.col("city"),
                    F.lit(ALERT_TEXT).alias("alert"), F.col("severity"))
    return alerts.select(F.lit(None).cast("binary").alias("key"),
                         F.encode(F.to_json(body), "UTF-8").alias("value"))


MESSAGE_SCHEMA = "timestamp double, city string, alert string, severity int"


def parse_published(values: DataFrame) -> DataFrame:
    return values.select(F.from_json(F.col("value").cast("string"), MESSAGE_SCHEMA).alias("m")).select("m.*")
