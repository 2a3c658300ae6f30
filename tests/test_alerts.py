"""Alert topic: message checks, publishing, and streaming restarts."""

import datetime as dt
import glob
import json
import os
import shutil

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from oracle import compare, normalize
from roadlake.plans import alerts as plans
from roadlake.streaming import alerts as ops
from roadlake.streaming import jobs, minutes

TOPIC_SCHEMA = ("key binary, value binary, topic string, partition int, offset long, "
                "timestamp timestamp, timestampType int")
T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def messages(spark, values):
    rows = [(None, bytearray(v), "live_accidents", 0, i, T0 + dt.timedelta(seconds=i), 0)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


# Made-up messages covering each check; city spellings are invented test values.
ODD_VALUES = [
    b'{"timestamp": 1704110400.5, "city": " Paris ", "alert": "Accident Reported", "severity": 3}',
    b'{"timestamp": 1704110400, "city": "Saint-\\u00c9tienne", "alert": "x", "severity": 7}',
    b'{"timestamp": "1704110400", "city": "Lyon", "severity": 2}',
    b'{"timestamp": 1704110400.25, "severity": 2}',
    b'{"timestamp": 1704110400.25, "city": "   ", "severity": 2}',
    b'{"timestamp": 1704110400.25, "city": "Lyon", "severity": "3"}',
    b'{"timestamp": 1704110400.25, "city": "Lyon", "severity": 3.5}',
    b'{"timestamp": 1704110400.25, "city": "Lyon"}',
    b'{"timestamp": 1704110400.25, "city": "Lyon", "sev',
    b'[1, 2, 3]',
    b'\xff\xfe not utf-8',
    b'{"timestamp": 1.7041104E9, "city": "Marseille", "severity": 5}',
]


def test_quarantine_reasons(spark):
    rows = {r.offset: r.reason for r in ops.alert_quarantine(messages(spark, ODD_VALUES)).collect()}
    assert rows == {1: "bad_severity", 2: "no_timestamp", 3: "no_city", 4: "no_city",
                    5: "bad_severity", 6: "bad_severity", 7: "bad_severity", 8: "not_json",
                    9: "not_json", 10: "not_json"}
    bad = [r for r in ops.alert_quarantine(messages(spark, ODD_VALUES)).collect() if r.offset == 10][0]
    assert bad.value.startswith("�")


def test_parsed_fields(spark):
    got = {r.offset: r for r in ops.parse_alert_messages(messages(spark, ODD_VALUES)).collect()}
    assert sorted(got) == [0, 1, 3, 4, 5, 6, 7, 11]
    assert got[0].city == "Paris" and got[0].severity == 3
    assert got[0].event_time == dt.datetime(2024, 1, 1, 12, 0, 0, 500000)
    assert got[1].city == "Saint-Étienne" and got[1].severity == 7
    assert got[5].severity is None and got[6].severity is None
    assert got[11].event_time == dt.datetime(2024, 1, 1, 12, 0, 0)


def test_city_key_folds_case_blanks_and_composition(spark):
    df = spark.createDataFrame([(" Saint-Étienne ",), ("SAINT-ÉTIENNE",), ("  ",), (None,)], "city string")
    keys = [r[0] for r in df.select(ops.city_key(F.col("city"))).collect()]
    assert keys == ["saint-étienne", "saint-étienne", None, None]


def test_event_message_golden(spark):
    events = spark.createDataFrame([(1702, dt.datetime(2023, 11, 14, 22, 13, 20, 123456), 3)],
                                   "event_id long, ts timestamp, user_id long")
    alerts = ops.events_as_alerts(events).withColumn("severity", F.lit(3))
    value = ops.alert_message_values(alerts).first().value
    assert json.loads(bytes(value)) == {"timestamp": 1700000000.123456, "city": "Paris",
                                        "alert": "Accident Reported", "severity": 3}


def test_publish_batch_and_stream_alike(spark, sf001, scratch):
    events = spark.read.parquet(f"{sf001}/events.parquet")
    batch_out = f"{scratch}/batch"
    jobs.publish_alerts(ops.events_as_alerts(events), sink_format="parquet", path=batch_out)
    stream = (spark.readStream.schema(events.schema).option("pathGlobFilter", "events.parquet")
              .parquet(sf001))
    q = jobs.publish_alerts(ops.events_as_alerts(stream), sink_format="parquet", path=f"{scratch}/stream",
                            checkpoint_dir=f"{scratch}/ck", available_now=True)
    q.awaitTermination()
    a = normalize(ops.parse_published(spark.read.parquet(batch_out)).collect())
    b = normalize(ops.parse_published(spark.read.parquet(f"{scratch}/stream")).collect())
    assert a == b and len(a) == events.count()


def _split_topic(src_dir, dest, parts):
    table = pq.read_table(os.path.join(src_dir, "alert_messages.parquet"))
    os.makedirs(dest, exist_ok=True)
    step = (table.num_rows + parts - 1) // parts
    names = []
    for i in range(parts):
        name = os.path.join(dest, f"part-{i:03d}-alert_messages.parquet")
        pq.write_table(table.slice(i * step, step), name)
        names.append(name)
    return names


def test_ingest_survives_restarts_without_loss_or_copies(spark, sf001, scratch):
    staging = f"{scratch}/staging"
    names = _split_topic(sf001, staging, 4)
    topic = f"{scratch}/topic"
    os.makedirs(topic)
    table, bad, ck = f"{scratch}/alerts", f"{scratch}/bad", f"{scratch}/ck"

    def run():
        stream = jobs.read_topic(spark, files_dir=topic, file_name="*alert_messages.parquet",
                                 max_files_per_trigger=1)
        for q in jobs.start_ingest(stream, table, bad, ck, available_now=True):
            q.awaitTermination()

    for name in names[:2]:
        shutil.copy(name, topic)
    run()
    run()  # a restart with nothing new adds nothing
    for name in names[2:]:
        shutil.copy(name, topic)
    run()
    got = spark.read.parquet(table)
    expected = plans.ingest_alert_stream(spark, sf001)
    assert got.count() == expected.count()
    assert got.select("partition", "offset").distinct().count() == got.count()
    total = spark.read.parquet(f"{sf001}/alert_messages.parquet").count()
    assert got.count() + spark.read.parquet(bad).count() == total


def _topic_with_flush(spark, sf001, scratch):
    """The test topic plus one made-up far-future message that moves the watermark."""
    topic = f"{scratch}/topic"
    os.makedirs(topic)
    shutil.copy(os.path.join(sf001, "alert_messages.parquet"), os.path.join(topic, "a-alert_messages.parquet"))
    return topic


def _append_flush(spark, topic, n):
    future = dt.datetime(2030, 1, 1) + dt.timedelta(minutes=n)
    body = json.dumps({"timestamp": (future - dt.datetime(1970, 1, 1)).total_seconds(),
                       "city": "zz-flush", "alert": "flush", "severity": 1}).encode()
    df = spark.createDataFrame([(None, bytearray(body), "live_accidents", 99, n, future, 0)], TOPIC_SCHEMA)
    tmp = f"{topic}-tmp{n}"
    df.coalesce(1).write.parquet(tmp)
    shutil.copy(glob.glob(f"{tmp}/part-*.parquet")[0], os.path.join(topic, f"z{n}-alert_messages.parquet"))


def test_latest_alert_upsert_stream(spark, sf001, scratch):
    topic = _topic_with_flush(spark, sf001, scratch)
    table = f"{scratch}/latest"
    stream = jobs.read_topic(spark, files_dir=topic, file_name="*alert_messages.parquet")
    parsed = ops.parse_alert_messages(stream)
    jobs.start_latest_alert_upsert(parsed, table, f"{scratch}/ck", available_now=True).awaitTermination()
    jobs.start_latest_alert_upsert(parsed, table, f"{scratch}/ck", available_now=True).awaitTermination()
    got = spark.read.parquet(table)
    expected = plans.latest_alert_per_city(spark, sf001)
    assert normalize(got.collect()) == normalize(expected.collect())
    assert glob.glob(f"{table}/*.parquet")


def test_streaming_dedupe_and_late_alerts_equal_batch(spark, sf001, scratch):
    names = _split_topic(sf001, f"{scratch}/staging", 3)
    topic = f"{scratch}/topic"
    os.makedirs(topic)

    def run():
        parsed = ops.parse_alert_messages(
            jobs.read_topic(spark, files_dir=topic, file_name="*alert_messages.parquet", max_files_per_trigger=1))
        jobs.start_dedupe(parsed, f"{scratch}/dedupe", f"{scratch}/ck", available_now=True).awaitTermination()

    shutil.copy(names[2], topic)
    run()
    _append_flush(spark, topic, 0)
    run()
    for name in names[:2]:
        shutil.copy(name, topic)
    run()
    alerts = jobs.first_copies(spark, f"{scratch}/dedupe").where(F.col("partition") != 99)
    assert normalize(alerts.drop("broker_time").collect()) == normalize(plans.dedupe_alert_messages(spark, sf001).collect())
    assert normalize(ops.late_alerts(alerts).collect()) == normalize(plans.late_alerts(spark, sf001).collect())


def _alert(city, event, received, offset):
    """A made-up topic record."""
    body = json.dumps({"timestamp": (event - dt.datetime(1970, 1, 1)).total_seconds(), "city": city,
                       "alert": "x", "severity": 2}).encode()
    return None, bytearray(body), "live_accidents", 0, offset, received, 0


def _stream_batches(spark, scratch, batches, start):
    """Deliver each batch of records to a topic folder and let ``start`` consume it before the next."""
    topic = f"{scratch}/topic"
    os.makedirs(topic)
    for n, rows in enumerate(batches):
        spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.parquet(f"{scratch}/made{n}")
        shutil.copy(glob.glob(f"{scratch}/made{n}/part-*.parquet")[0], f"{topic}/{n}-alert_messages.parquet")
        start(ops.parse_alert_messages(jobs.read_topic(
            spark, files_dir=topic, file_name="*alert_messages.parquet"))).awaitTermination()


def test_very_late_and_future_dated_alerts_cost_no_others(spark, scratch):
    hour = dt.timedelta(hours=1)
    batches = [[_alert("Paris", T0, T0, 0), _alert("Nice", dt.datetime(2030, 1, 1), T0, 1)],
               [_alert("Lyon", T0 - 72 * hour, T0 + hour, 2), _alert("Paris", T0, T0 + hour, 3)],
               [_alert("Lille", T0 + hour, T0 + hour, 4)]]
    _stream_batches(spark, scratch, batches, lambda parsed: jobs.start_dedupe(
        parsed, f"{scratch}/dedupe", f"{scratch}/ck", available_now=True))
    got = jobs.first_copies(spark, f"{scratch}/dedupe")
    expected = ops.dedupe_alerts(ops.parse_alert_messages(
        spark.createDataFrame([row for rows in batches for row in rows], TOPIC_SCHEMA)))
    assert normalize(got.select(expected.columns).collect()) == normalize(expected.collect())
    assert [r.city for r in ops.late_alerts(got).collect()] == ["Lyon"]
    assert {r.city: r.copies for r in got.collect()} == {"Paris": 2, "Nice": 1, "Lyon": 1, "Lille": 1}


def test_future_dated_alert_closes_no_window(spark, scratch):
    later = T0 + dt.timedelta(hours=9)
    batches = [[_alert("Nice", dt.datetime(2030, 1, 1), T0, 0)], [_alert("Paris", T0, T0, 1)],
               [_alert("Lille", later, later, 2)], [_alert("Lille", later, later, 3)]]
    _stream_batches(spark, scratch, batches, lambda parsed: jobs.start_dedupe(
        parsed, f"{scratch}/merged", f"{scratch}/ck", available_now=True))
    closed = jobs.closed_windows(spark, f"{scratch}/merged")
    assert [(r.city_key, r.alerts) for r in closed.collect()] == [("paris", 1)]
    every = minutes.tumbling_counts(jobs.minute_counts(spark, f"{scratch}/merged"))
    assert {r.city_key: r.alerts for r in every.collect()} == {"paris": 1, "lille": 1, "nice": 1}


def test_window_stays_open_for_a_slow_partition(spark, scratch):
    later = T0 + dt.timedelta(hours=9)
    slow = list(_alert("Lyon", T0, T0, 0))
    slow[3] = 1
    _stream_batches(spark, scratch, [[_alert("Paris", T0, T0, 0), tuple(slow)], [_alert("Paris", later, later, 1)]],
                    lambda parsed: jobs.start_dedupe(parsed, f"{scratch}/merged", f"{scratch}/ck", available_now=True))
    assert jobs.closed_windows(spark, f"{scratch}/merged").isEmpty()


def test_merged_tables_of_an_empty_topic(spark, scratch):
    assert jobs.first_copies(spark, f"{scratch}/none").isEmpty()
    assert jobs.late_copies(spark, f"{scratch}/none").isEmpty()
    assert jobs.closed_windows(spark, f"{scratch}/none").isEmpty()
    assert minutes.sessions(jobs.minute_counts(spark, f"{scratch}/none")).isEmpty()


def test_streamed_reports_equal_sql_whatever_the_order_of_batches(spark, sf001, scratch):
    names = _split_topic(sf001, f"{scratch}/staging", 4)
    topic = f"{scratch}/topic"
    os.makedirs(topic)
    for some in (names[3:], names[1:2], [names[0], names[2]], []):
        for name in some:
            shutil.copy(name, topic)
        parsed = ops.parse_alert_messages(
            jobs.read_topic(spark, files_dir=topic, file_name="*alert_messages.parquet", max_files_per_trigger=1))
        jobs.start_dedupe(parsed, f"{scratch}/merged", f"{scratch}/ck", available_now=True).awaitTermination()
    counts = jobs.minute_counts(spark, f"{scratch}/merged")
    reports = [(minutes.tumbling_counts, plans.ALERT_COUNTS_TUMBLING_SQL), (minutes.sliding_severity, plans.ALERT_SLIDING_SEVERITY_SQL),
               (minutes.sessions, plans.ALERT_SESSIONS_SQL), (minutes.latest_per_city, plans.LATEST_ALERT_PER_CITY_SQL),
               (minutes.rate_anomalies, plans.ALERT_RATE_ANOMALIES_SQL), (minutes.daily_summary, plans.ALERT_DAILY_SUMMARY_SQL),
               (minutes.heavy_hitters, plans.ALERT_HEAVY_HITTERS_APPROX_SQL)]
    assert {report.__name__: compare(report(counts), sql, sf001) for report, sql in reports} == {r.__name__: None for r, _ in reports}
    assert compare(jobs.late_copies(spark, f"{scratch}/merged"), plans.LATE_ALERTS_SQL, sf001) is None


def test_session_gap_of_exactly_ten_minutes_continues(spark):
    base = dt.datetime(2024, 1, 1, 8, 0, 0)
    times = [base, base + dt.timedelta(minutes=10), base + dt.timedelta(minutes=20, microseconds=1)]
    df = spark.createDataFrame([("paris", t, 3) for t in times], "city_key string, event_time timestamp, severity int")
    rows = sorted(tuple(r) for r in ops.alert_sessions(df).collect())
    assert [(r[1], r[2], r[3]) for r in rows] == [(base, times[1], 2), (times[2], times[2], 1)]


def test_quarantine_stream_across_restarts(spark, sf001, scratch):
    names = _split_topic(sf001, f"{scratch}/staging", 3)
    topic = f"{scratch}/topic"
    os.makedirs(topic)

    def run():
        stream = jobs.read_topic(spark, files_dir=topic, file_name="*alert_messages.parquet",
                                 max_files_per_trigger=1)
        jobs.start_quarantine(stream, f"{scratch}/q", f"{scratch}/ck", available_now=True).awaitTermination()

    shutil.copy(names[0], topic)
    run()
    run()
    for name in names[1:]:
        shutil.copy(name, topic)
    run()
    got = spark.read.parquet(f"{scratch}/q")
    expected = ops.alert_quarantine(spark.read.parquet(f"{sf001}/alert_messages.parquet"))
    assert normalize(got.collect()) == normalize(expected.collect())


def test_sessions_do_not_depend_on_the_bucket_width(spark, sf001):
    keyed = ops.keyed_alerts(ops.dedupe_alerts(plans.ingested_alerts(spark, sf001)), on_time_only=True)
    a = normalize(ops.alert_sessions(keyed, bucket="1 hour").collect())
    b = normalize(ops.alert_sessions(keyed, bucket="1 day").collect())
    c = normalize(ops.alert_sessions(keyed, bucket="7 minutes").collect())
    assert a == b == c
