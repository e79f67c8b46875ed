"""Input that looks right and is not, made up for the tests, and inputs in many files."""

import json

from pyspark.sql import functions as F

from shoplake.functions.ids import parse_id
from shoplake.functions.money import parse_amount
from shoplake.functions.temporal import parse_day
from shoplake.operators import events
from shoplake.plans import jobs
from shoplake.sources.csv import read_csv_text, write_csv_text
from shoplake.sources.documents import DocumentStore
from shoplake.sources.tables import EVENT_MESSAGE_SCHEMA


def test_values_with_a_final_line_break_are_rejected(spark):
    row = spark.range(1).select(parse_id(F.lit("12\n")), parse_amount(F.lit("5.00\n")), parse_day(F.lit("2024-01-05\n"))).first()
    assert tuple(row) == (None, None, None)


def test_only_single_json_objects_are_decoded(spark):
    good = '{"event_type": "purchase", "price": 1600}'
    bad = ["{'event_type':'purchase','price':1600}", good + " trailing", good + good, '{"event_type": "purchase", "price": NaN}', f"[{good}]", "", good + "," + good]
    rows = [(0, i, None, "t", None, bytearray(p.encode())) for i, p in enumerate([*bad, good, "{}", '{"event_type": "purchase", "price": "NaN"}'])]
    messages = spark.createDataFrame(rows, EVENT_MESSAGE_SCHEMA)
    decoded = {r.msg_offset: r for r in events.decode_events(messages).collect()}
    assert all(decoded[i].event_type is None and decoded[i].price is None for i in range(len(bad)))
    assert decoded[len(bad)].price == 1600 and decoded[len(bad) + 2].price is None
    assert sorted(r.msg_offset for r in events.corrupt_event_records(messages).collect()) == list(range(len(bad)))


def test_csv_keeps_quotes_commas_and_line_breaks(spark, scratch):
    rows = [('a "quoted", b', "two\nlines"), ("\\", 'ends in "'), (" padded ", "x,y")]
    path = write_csv_text(spark.createDataFrame(rows, "a string, b string"), f"{scratch}/csv")
    assert sorted(map(tuple, read_csv_text(spark, path, ["a", "b"], multi_line=True).collect())) == sorted(rows)


def test_documents_keep_null_fields(spark, scratch):
    DocumentStore(f"{scratch}/docs").write(spark.createDataFrame([("2024-01", None)], "month string, growth double"), "m")
    assert json.loads(spark.read.text(f"{scratch}/docs/m").first().value) == {"month": "2024-01", "growth": None}


def test_streams_read_a_topic_of_many_files(spark, tiny, scratch):
    jobs.messages(spark, tiny).repartition(3).write.parquet(f"{scratch}/event_messages.parquet")
    key = lambda df: sorted((r.window_start, r.event_type or "", r["count"]) for r in df.collect())
    assert key(jobs.stream_window_counts(spark, scratch)) == key(jobs.event_window_counts_batch(spark, tiny))
