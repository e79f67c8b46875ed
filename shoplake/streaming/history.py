"""Shop events kept in the lake, so that they can be queried beside sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplake.operators.events import eventless_messages, whole_events
from shoplake.sources.lake import Lake
from shoplake.streaming.monitors import await_monitors
from shoplake.streaming.sinks import start_append

EVENTS, QUARANTINE = "events", "event_quarantine"
EVENT_HISTORY_SCHEMA = "event_time timestamp, event_type string, user_id bigint, product string, price double, event_date date"


def event_history(messages: DataFrame) -> DataFrame:
    """Every event once, with its UTC day. Retries have equal payloads and count as one
    event, however late they come; of each event a digest of its payload is remembered."""
    found = whole_events(messages, keys=["payload"]).withColumn("digest", F.unhex(F.sha2("payload", 256)))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("event_time") / 86_400).cast("int"))
    return found.drop("payload").dropDuplicates(["digest"]).drop("digest").withColumn("event_date", day)


def load_events(messages: DataFrame, lake: Lake, checkpoint: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Add the stream's new events to the silver table ``events``, stored by event day,
    and messages that hold no event to ``event_quarantine``, until either stops.

    Both tables grow by whole micro-batches, each written once. A later run with the same
    ``checkpoint`` goes on where the last one ended. The digests are kept on disk."""
    events = start_append(event_history(messages), lake.path("silver", EVENTS), f"{checkpoint}/{EVENTS}", trigger, EVENTS, lake.fmt, ["event_date"], lake.options)
    rest = start_append(eventless_messages(messages), lake.path("silver", QUARANTINE), f"{checkpoint}/{QUARANTINE}", trigger, QUARANTINE, lake.fmt, options=lake.options)
    queries = [events, rest]
    await_monitors(queries, bounded=bool(trigger) and ("availableNow" in trigger or "once" in trigger))
    return queries
