"""The two event monitors as streaming queries.

* High-value alerts: stateless filter, append mode, file sink.
* Window counts and traffic spikes: tumbling event-time windows per event
  type in complete mode. Without a watermark every late event still counts
  and every window stays in state; ``start_watermarked_counts`` bounds the
  state for long runs by dropping events later than the watermark.

Each can write to the console instead of a table (``fmt="console"``), in full width.
Every query takes its checkpoint location from the caller; offsets, state
and the commit log live there, so a stopped query resumes after its last
committed micro-batch.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplake.operators.events import (
    ALERT_MIN_PRICE,
    HIGH_VALUE_ALERTS_SQL,
    TRAFFIC_SPIKES_SQL,
    SPIKE_MIN_COUNT,
    UNUSUAL_FACTOR,
    USUAL_WINDOWS,
    WINDOW_LENGTH,
    decode_events,
    high_value_alerts,
    traffic_spikes,
    unusual_traffic,
    window_counts,
)
from shoplake.streaming.sinks import start_append, start_complete

ALERT_COLUMNS = ["msg_partition", "msg_offset", "event_time", "event_type", "user_id", "product", "price"]


def start_high_value_alerts(
    messages: DataFrame,
    sink_path: str,
    checkpoint: str,
    min_price: float = ALERT_MIN_PRICE,
    trigger: dict | None = None,
    fmt: str = "parquet",
    name: str = "high_value_alerts",
) -> StreamingQuery:
    """Append an alert row per purchase priced above ``min_price``."""
    alerts = high_value_alerts(decode_events(messages), min_price=min_price).select(*ALERT_COLUMNS)
    return start_append(alerts, sink_path, checkpoint, trigger, name, fmt)


def start_window_counts(
    messages: DataFrame,
    sink_path: str,
    checkpoint: str,
    length: str = WINDOW_LENGTH,
    trigger: dict | None = None,
    fmt: str = "parquet",
    name: str = "window_counts",
) -> StreamingQuery:
    """Complete-mode counts per window and event type, no watermark."""
    counts = window_counts(decode_events(messages), length)
    return start_complete(counts, sink_path, checkpoint, trigger, name, fmt)


def start_traffic_spikes(
    messages: DataFrame,
    sink_path: str,
    checkpoint: str,
    length: str = WINDOW_LENGTH,
    min_count: int = SPIKE_MIN_COUNT,
    trigger: dict | None = None,
    fmt: str = "parquet",
    name: str = "traffic_spikes",
) -> StreamingQuery:
    """Complete-mode windows whose count exceeds ``min_count``, including
    windows pushed over it by late events."""
    spikes = traffic_spikes(window_counts(decode_events(messages), length), min_count)
    return start_complete(spikes, sink_path, checkpoint, trigger, name, fmt)


def start_unusual_traffic(
    messages: DataFrame,
    sink_path: str,
    checkpoint: str,
    length: str = WINDOW_LENGTH,
    min_count: int = SPIKE_MIN_COUNT,
    factor: float = UNUSUAL_FACTOR,
    windows: int = USUAL_WINDOWS,
    trigger: dict | None = None,
    fmt: str = "parquet",
    name: str = "unusual_traffic",
) -> StreamingQuery:
    """Windows busier than is usual for their event type. A late event corrects its own
    window and what is usual for those after it, so the table is replaced after each
    micro-batch. The state holds one count per window and type."""

    def unusual(counts: DataFrame) -> DataFrame:
        return unusual_traffic(counts, min_count, factor, windows)

    return start_complete(window_counts(decode_events(messages), length), sink_path, checkpoint, trigger, name, fmt, unusual)


def start_watermarked_counts(
    messages: DataFrame,
    sink_path: str,
    checkpoint: str,
    length: str = WINDOW_LENGTH,
    watermark: str = "10 minutes",
    trigger: dict | None = None,
    fmt: str = "parquet",
    name: str = "watermarked_window_counts",
) -> StreamingQuery:
    """Window counts with a watermark, in append mode.

    A window is written once, when the watermark (the latest event time seen
    minus ``watermark``) passes its end; its state is then dropped, so state
    stays bounded however long the query runs. Events later than the
    watermark are dropped, and windows still open when the input ends are
    not written.
    """
    events = decode_events(messages).withWatermark("event_time", watermark)
    counts = window_counts(events, length)
    return start_append(counts, sink_path, checkpoint, trigger, name, fmt)


def await_monitors(queries: list[StreamingQuery], bounded: bool = False, poll_seconds: float = 1.0) -> None:
    """Block until a query stops.

    If a query failed, the others are stopped and its error is raised, so a
    failure of one monitor fails the job. If a query stopped cleanly, the
    others are stopped too, unless the queries run with a bounded trigger
    (``bounded``, as with ``availableNow``): then each is let finish its input.
    """
    while True:
        for q in queries:
            if q.isActive:
                continue
            err = q.exception()
            if err is not None:
                for other in queries:
                    if other.isActive:
                        other.stop()
                raise err
            for other in queries:
                if other.isActive and not bounded:
                    other.stop()
            for other in queries:
                other.awaitTermination()
                if other.exception() is not None:
                    raise other.exception()
            return
        time.sleep(poll_seconds)


def run_monitors(
    messages: DataFrame,
    alerts_path: str,
    alerts_checkpoint: str,
    spikes_path: str,
    spikes_checkpoint: str,
    min_price: float = ALERT_MIN_PRICE,
    length: str = WINDOW_LENGTH,
    min_count: int = SPIKE_MIN_COUNT,
    trigger: dict | None = None,
    fmt: str = "parquet",
) -> list[StreamingQuery]:
    """Run both monitors on one event stream, each with its own checkpoint
    and output mode, until either stops."""
    bounded = bool(trigger) and any(k in trigger for k in ("availableNow", "once"))
    queries = [
        start_high_value_alerts(messages, alerts_path, alerts_checkpoint, min_price, trigger, fmt),
        start_traffic_spikes(messages, spikes_path, spikes_checkpoint, length, min_count, trigger, fmt),
    ]
    await_monitors(queries, bounded)
    return queries


def stream_result_counts(spark, tables: dict[str, str]) -> DataFrame:
    """Row counts of monitor sinks, one row per monitor."""
    out = None
    for monitor, path in tables.items():
        part = spark.read.parquet(path).agg(F.lit(monitor).alias("monitor"), F.count(F.lit(1)).alias("rows"))
        out = part if out is None else out.unionByName(part)
    return out


# Reference SQL (DuckDB): row counts of the two monitors' final results.
STREAM_MONITORS_SQL = f"""
SELECT 'high_value_alerts' AS monitor, count(*) AS rows FROM ({HIGH_VALUE_ALERTS_SQL})
UNION ALL SELECT 'traffic_spikes', count(*) FROM ({TRAFFIC_SPIKES_SQL})
"""
