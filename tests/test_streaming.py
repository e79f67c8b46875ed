"""Streaming monitors equal their batch results and survive restarts."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from shoplake.operators import events
from shoplake.sources.lake import Lake
from shoplake.sources.tables import EVENT_MESSAGE_SCHEMA
from shoplake.sources.topic import messages_from_kafka, read_topic_stream
from shoplake.streaming import history, monitors, revenue
from shoplake.streaming.sinks import STATE_STORE

ONCE = {"availableNow": True}


def made_up_messages(spark, start_offset, n, minute=0):
    """Made-up shop events: bursts of views, some expensive purchases, one late event."""
    rows = []
    for i in range(n):
        off = start_offset + i
        t = dt.datetime(2025, 12, 1, 10, minute, 0) + dt.timedelta(seconds=(off * 7) % 50)
        kind = ["view", "view", "view", "purchase", "click"][off % 5]
        price = 1400.0 + (off % 4) * 100 if kind == "purchase" else 0
        body = {"timestamp": t.strftime("%Y-%m-%dT%H:%M:%S"), "event_type": kind, "user_id": off % 9,
                "product": "Lamp", "price": price}
        rows.append((0, off, t + dt.timedelta(seconds=1), "shop-activity", None, bytearray(json.dumps(body).encode())))
    return spark.createDataFrame(rows, EVENT_MESSAGE_SCHEMA)


def batch_counts(messages):
    return sorted(tuple(r) for r in events.window_counts(events.decode_events(messages)).collect())


def test_stream_counts_equal_batch(spark, scratch):
    msgs = made_up_messages(spark, 0, 200)
    msgs.write.parquet(f"{scratch}/topic")
    monitors.start_window_counts(read_topic_stream(spark, f"{scratch}/topic"), f"{scratch}/out", f"{scratch}/ck",
                                 trigger=ONCE).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/out").collect())
    assert got == batch_counts(msgs)


def test_restart_counts_nothing_twice(spark, scratch):
    topic, parts = f"{scratch}/topic", [made_up_messages(spark, 0, 120), made_up_messages(spark, 120, 80, minute=0),
                                        made_up_messages(spark, 200, 50, minute=3)]
    for part in parts:
        part.write.mode("append").parquet(topic)
        for start in (monitors.start_window_counts, monitors.start_high_value_alerts):
            name = start.__name__
            start(read_topic_stream(spark, topic, max_files_per_trigger=1), f"{scratch}/{name}/out",
                  f"{scratch}/{name}/ck", trigger=ONCE).awaitTermination()
    whole = parts[0].unionByName(parts[1]).unionByName(parts[2])
    got = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/start_window_counts/out").collect())
    assert got == batch_counts(whole)
    alerts = spark.read.parquet(f"{scratch}/start_high_value_alerts/out")
    want = events.high_value_alerts(events.decode_events(whole))
    assert sorted(r.msg_offset for r in alerts.collect()) == sorted(r.msg_offset for r in want.collect())


def test_state_is_kept_on_disk_unless_chosen_otherwise(spark, scratch):
    topic, parts = f"{scratch}/topic", [made_up_messages(spark, 0, 50), made_up_messages(spark, 50, 50)]

    def on_disk(checkpoint):
        query = monitors.start_window_counts(read_topic_stream(spark, topic), f"{scratch}/{checkpoint}/out", f"{scratch}/{checkpoint}", trigger=ONCE)
        query.awaitTermination()
        return any(name.startswith("rocksdb") for name in query.lastProgress["stateOperators"][0]["customMetrics"])

    parts[0].write.parquet(topic)
    assert on_disk("new") and not spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider")
    assert not on_disk("chosen")
    spark.conf.unset(STATE_STORE)
    parts[1].write.mode("append").parquet(topic)
    assert on_disk("new") and not on_disk("chosen")
    for checkpoint in ("new", "chosen"):
        got = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/{checkpoint}/out").collect())
        assert got == batch_counts(parts[0].union(parts[1]))


def test_two_monitors_share_one_source(spark, scratch):
    msgs = made_up_messages(spark, 0, 300)
    msgs.write.parquet(f"{scratch}/topic")
    stream = read_topic_stream(spark, f"{scratch}/topic")
    monitors.run_monitors(stream, f"{scratch}/a", f"{scratch}/ack", f"{scratch}/s", f"{scratch}/sck", trigger=ONCE)
    decoded = events.decode_events(msgs)
    assert spark.read.parquet(f"{scratch}/a").count() == events.high_value_alerts(decoded).count()
    spikes = events.traffic_spikes(events.window_counts(decoded))
    assert sorted(spark.read.parquet(f"{scratch}/s").collect()) == sorted(spikes.collect())


def test_watermark_drops_events_later_than_it(spark, scratch):
    on_time = made_up_messages(spark, 0, 100, minute=0)
    much_later = made_up_messages(spark, 100, 20, minute=40)
    late = made_up_messages(spark, 120, 10, minute=0)  # event time 40 minutes behind
    topic = f"{scratch}/topic"
    for part in (on_time, much_later, late):
        part.write.mode("append").parquet(topic)
        monitors.start_watermarked_counts(read_topic_stream(spark, topic), f"{scratch}/out", f"{scratch}/ck",
                                          trigger=ONCE).awaitTermination()
    got = spark.read.parquet(f"{scratch}/out")
    # Closed windows of the on-time part are written once and never grow.
    want = events.window_counts(events.decode_events(on_time))
    assert sorted(got.where(F.minute("window_start") < 10).collect()) == sorted(want.collect())


def test_live_revenue_survives_restarts_and_late_retries(spark, scratch):
    topic, customers = f"{scratch}/topic", spark.createDataFrame([(1, "France"), (2, None), (3, "Spain")], "customer_id long, country string")
    customers.write.parquet(f"{scratch}/customers")
    parts = [made_up_messages(spark, 0, 120), made_up_messages(spark, 120, 80)]
    retries = parts[0].withColumn("msg_offset", F.col("msg_offset") + 1000)
    for part in (parts[1], parts[0], retries):
        part.write.mode("append").parquet(topic)
        stored = spark.read.parquet(f"{scratch}/customers")
        revenue.start_live_revenue(read_topic_stream(spark, topic, max_files_per_trigger=2), stored, f"{scratch}/out", f"{scratch}/ck",
                                   trigger=ONCE).awaitTermination()
    bought = events.distinct_events(parts[0].union(parts[1])).where("event_type = 'purchase'")
    want = bought.join(customers, bought.user_id == customers.customer_id, "left").groupBy(F.date_trunc("hour", "event_time"), "country").agg(F.count("*"), F.sum("price"))
    assert sorted(map(str, spark.read.parquet(f"{scratch}/out").collect())) == sorted(str(r) for r in want.toDF("window_start", "country", "purchases", "revenue").collect())


def test_unusual_traffic_survives_restarts_in_any_order(spark, scratch):
    parts = [made_up_messages(spark, 0, 300), made_up_messages(spark, 300, 40, minute=2), made_up_messages(spark, 340, 300, minute=59)]
    counts = events.window_counts(events.decode_events(parts[0].union(parts[1]).union(parts[2])))
    want = sorted(events.unusual_traffic(counts, factor=1, windows=3).collect())
    assert 0 < len(want) < events.traffic_spikes(counts).count()
    for name, order in ("early", [0, 1, 2]), ("late", [2, 0, 1]):
        for i in order:
            parts[i].write.mode("append").parquet(f"{scratch}/{name}/topic")
            stream = read_topic_stream(spark, f"{scratch}/{name}/topic", max_files_per_trigger=4)
            monitors.start_unusual_traffic(stream, f"{scratch}/{name}/out", f"{scratch}/{name}/ck", factor=1, windows=3, trigger=ONCE).awaitTermination()
        assert sorted(spark.read.parquet(f"{scratch}/{name}/out").collect()) == want


def test_event_history_keeps_each_event_once(spark, scratch):
    parts = [made_up_messages(spark, 0, 60), made_up_messages(spark, 60, 40)]
    retries = parts[0].withColumn("msg_offset", F.col("msg_offset") + 1000)
    # Made-up payloads that hold no event, and one event without any field.
    odd = [(0, 2000 + i, dt.datetime(2025, 12, 1), "shop-activity", None, p) for i, p in enumerate([None, bytearray(b"{bad"), bytearray(b"{bad"), bytearray(b"{}")])]
    lake = Lake(f"{scratch}/lake")
    for part in (parts[1], parts[0], retries, spark.createDataFrame(odd, EVENT_MESSAGE_SCHEMA), None):
        if part is not None:
            part.write.mode("append").parquet(f"{scratch}/topic")
        history.load_events(read_topic_stream(spark, f"{scratch}/topic", max_files_per_trigger=3), lake, f"{scratch}/ck", ONCE)
    stored = lake.read(spark, "silver", history.EVENTS)
    distinct = parts[0].union(parts[1]).select("payload").distinct().count()
    assert {(str(r.event_date), r["count"]) for r in stored.groupBy("event_date").count().collect()} == {("2025-12-01", distinct), ("None", 1)}
    kept = lake.read(spark, "silver", history.QUARANTINE).collect()
    assert sorted((r.msg_offset, r.payload and bytes(r.payload)) for r in kept) == [(2000, None), (2001, b"{bad"), (2002, b"{bad")]


def test_monitors_write_to_the_console(spark, scratch):
    made_up_messages(spark, 0, 60).write.parquet(f"{scratch}/topic")
    queries = monitors.run_monitors(read_topic_stream(spark, f"{scratch}/topic"), "", f"{scratch}/ck1", "", f"{scratch}/ck2", trigger=ONCE, fmt="console")
    for query in queries:
        assert "Console" in query.lastProgress["sink"]["description"] and query.lastProgress["numInputRows"] == 60


def test_kafka_records_become_messages(spark):
    record = (bytearray(b"k"), bytearray(b"{}"), "shop-activity", 3, 17, dt.datetime(2025, 12, 1), 0)
    records = spark.createDataFrame([record], "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int")
    messages = messages_from_kafka(records)
    assert ", ".join(f"{c} {t}" for c, t in messages.dtypes) == EVENT_MESSAGE_SCHEMA
    assert tuple(messages.first()) == (3, 17, dt.datetime(2025, 12, 1), "shop-activity", b"k", b"{}")
