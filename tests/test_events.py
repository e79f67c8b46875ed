"""Event decoding, publishing and window counts on messages built here."""

from __future__ import annotations

import collections
import datetime as dt
import json

import pytest

from shoplake.operators import events
from shoplake.sources.tables import EVENT_MESSAGE_SCHEMA
from shoplake.sources.topic import publish_messages, read_published

BROKER = dt.datetime(2025, 12, 2, 0, 0, 0)

# Made-up topic payloads for the test, including malformed ones.
PAYLOADS = [
    '{"timestamp": "2025-12-01T10:00:01.500000", "event_type": "purchase", "user_id": 7, "product": "Lamp", "price": 1600.5}',
    '{"timestamp": "2025-12-01T10:00:09", "event_type": "purchase", "user_id": 7, "product": "Lamp", "price": 1500}',
    '{"timestamp": "2025-12-01T10:00:10", "event_type": "click", "user_id": 8, "product": null, "price": 0}',
    '{"timestamp": "01/12/2025 10:00:00", "event_type": "view", "user_id": 9, "product": "Pen", "price": 0}',
    '{"event_type": "VIEW", "product": "Pen", "price": 0, "extra": [1, 2]}',
    '{"timestamp": "2025-12-01T10:00:02", "event_type": "add_to_cart", "user_id": "x", "product": "Desk", "price": null}',
    '{"timestamp": "2025-12-01T10:00:03", "event_type": "purch',
    "{bad",
    "",
    "[1, 2, 3]",
    "plain text",
    None,
]


@pytest.fixture()
def messages(spark):
    rows = [
        (0, i, BROKER, "shop-activity", None, None if p is None else bytearray(p.encode("utf-8")))
        for i, p in enumerate(PAYLOADS)
    ]
    return spark.createDataFrame(rows, EVENT_MESSAGE_SCHEMA)


def test_decode_events(messages):
    rows = events.decode_events(messages).orderBy("msg_offset").collect()
    assert len(rows) == len(PAYLOADS)
    assert rows[0].event_time == dt.datetime(2025, 12, 1, 10, 0, 1, 500000)
    assert (rows[0].event_type, rows[0].user_id, rows[0].product, rows[0].price) == ("purchase", 7, "Lamp", 1600.5)
    assert rows[1].price == 1500.0
    assert rows[3].event_time is None and rows[3].event_type == "view"
    assert rows[4].event_time is None and rows[4].user_id is None and rows[4].event_type == "VIEW"
    # A field of the wrong type is NULL on its own; the rest of the event stays.
    assert rows[5].user_id is None and rows[5].product == "Desk" and rows[5].price is None
    for bad in rows[6:]:
        assert all(bad[f] is None for f in events.EVENT_FIELDS)


def test_corrupt_records_are_exposed(messages):
    got = sorted(r.msg_offset for r in events.corrupt_event_records(messages).collect())
    assert got == [6, 7, 8, 9, 10]


# Made-up payloads that begin like an event but are more than one JSON value.
TRAILING = ['{"event_type": "purchase", "price": 1600}]', '{"event_type": "purchase", "price": 1600}] x',
            '{"event_type": "purchase", "price": 1600}],[', '{"event_type": "purchase", "price": 1600}, {"a": 1}',
            '{"event_type": "purchase", "price": 1600} {"a": 1}']


def test_text_after_the_object_is_corrupt(spark):
    rows = [(0, i, BROKER, "shop-activity", None, bytearray(p.encode())) for i, p in enumerate(TRAILING)]
    odd = spark.createDataFrame(rows, EVENT_MESSAGE_SCHEMA)
    assert events.corrupt_event_records(odd).count() == len(TRAILING)
    assert events.high_value_alerts(events.decode_events(odd)).count() == 0


def test_text_fields_keep_other_values_as_json(spark):
    row = (0, 0, BROKER, "shop-activity", None, bytearray(b'{"event_type": 5, "product": {"a": 1}, "price": "12", "user_id": 7.5}'))
    event = events.decode_events(spark.createDataFrame([row], EVENT_MESSAGE_SCHEMA)).first()
    assert (event.event_type, event.product, event.price, event.user_id) == ("5", '{"a":1}', None, None)


def test_filtered_events_are_parsed_once(messages):
    counts = events.window_counts(events.decode_events(messages))
    assert counts._jdf.queryExecution().executedPlan().toString().count("from_json") == 1


def test_alerts_are_strict_and_exact_type(messages):
    alerts = events.high_value_alerts(events.decode_events(messages)).collect()
    assert [r.msg_offset for r in alerts] == [0]


def brute_force_counts(rows, seconds=10):
    counts = collections.Counter()
    for r in rows:
        if r.event_time is None:
            continue
        epoch = (r.event_time - dt.datetime(1970, 1, 1)).total_seconds()
        start = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=(epoch // seconds) * seconds)
        counts[(start, start + dt.timedelta(seconds=seconds), r.event_type)] += 1
    return counts


def test_window_counts_equal_brute_force(spark, messages):
    decoded = events.decode_events(messages)
    got = {(r.window_start, r.window_end, r.event_type): r["count"] for r in events.window_counts(decoded).collect()}
    assert got == brute_force_counts(decoded.collect())
    assert got[(dt.datetime(2025, 12, 1, 10, 0, 0), dt.datetime(2025, 12, 1, 10, 0, 10), "purchase")] == 2


def test_spikes_need_more_than_the_minimum(spark):
    counts = spark.createDataFrame(
        [(BROKER, BROKER, "view", 5), (BROKER, BROKER, "click", 6)],
        "window_start timestamp, window_end timestamp, event_type string, count bigint",
    )
    assert [r.event_type for r in events.traffic_spikes(counts).collect()] == ["click"]


def test_usual_traffic_equals_a_plain_mean(spark):
    length, start = dt.timedelta(seconds=10), dt.datetime(2025, 12, 1)
    counts = {(kind, i): (i * 7 + len(kind or "")) % 13 + 40 * (i % 29 == 0) for kind in ("view", None) for i in range(60) if i % 5}
    rows = [(start + i * length, start + (i + 1) * length, kind, n) for (kind, i), n in counts.items() if n]
    table = spark.createDataFrame(rows, "window_start timestamp, window_end timestamp, event_type string, count long")
    want = set()
    for (kind, i), n in counts.items():
        usual = sum(counts.get((kind, j), 0) for j in range(i - 8, i)) / 8
        if n > 5 and n > 2 * usual:
            want.add((start + i * length, kind, n, usual))
    got = events.unusual_traffic(table, factor=2, windows=8).drop("window_end").collect()
    assert len(got) == len(want) > 4 and set(map(tuple, got)) == want


def test_publish_round_trip(spark, messages, scratch):
    decoded = events.decode_events(messages).select(*events.EVENT_FIELDS)
    encoded = events.encode_events(decoded)
    first = json.loads(bytes(encoded.collect()[2].value).decode("utf-8"))
    assert first == {"timestamp": "2025-12-01T10:00:10.000000", "event_type": "click", "user_id": 8,
                     "product": None, "price": 0.0}
    topic = f"{scratch}/topic"
    publish_messages(encoded, topic)
    back = read_published(spark, topic)
    assert back.where("key IS NOT NULL").count() == 0
    def key(r):
        return tuple((v is None, str(v)) for v in r)

    assert sorted(events.decode_values(back).collect(), key=key) == sorted(decoded.collect(), key=key)
