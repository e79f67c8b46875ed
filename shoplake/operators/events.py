"""Shop activity events: decoding, bad-payload exposure, publishing,
tumbling-window counts, high-value alerts and traffic spikes.

The same functions serve batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.functions.temporal import EVENT_TIME_PATTERN, parse_event_time

# Declared payload schema: the producer's five fields.
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("product", T.StringType()),
        T.StructField("price", T.DoubleType()),
    ]
)
EVENT_FIELDS = ["event_time", "event_type", "user_id", "product", "price"]
MESSAGE_KEYS = ["msg_partition", "msg_offset"]

# The payload is read as the first element of a list that ends with a digest of the
# payload. Only a single JSON object gives exactly these two elements: text after the
# object, even a bracket that closes the list, changes or loses the second one.
_END = "_end"
_LIST_SCHEMA = T.ArrayType(T.StructType(PAYLOAD_SCHEMA.fields + [T.StructField(_END, T.LongType())]))
_JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Publishing format of the event time: local ISO text in UTC.
EVENT_TIME_TEXT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

WINDOW_LENGTH = "10 seconds"
ALERT_EVENT_TYPE = "purchase"
ALERT_MIN_PRICE = 1500.0
SPIKE_MIN_COUNT = 5
USUAL_WINDOWS = 360
UNUSUAL_FACTOR = 3


def payload_text(payload: Column | str = "payload") -> Column:
    c = F.col(payload) if isinstance(payload, str) else payload
    return c.cast("string")


def with_event(messages: DataFrame) -> DataFrame:
    """``messages`` with ``_event``: the fields of the payload, NULL unless it is a single
    JSON object. The payload is parsed once, also where a later filter on the fields
    would otherwise be moved before the parsing: ``explode`` keeps it behind."""
    text = payload_text()
    listed = F.concat(F.lit("["), text, F.lit(f',{{"{_END}":'), F.xxhash64(text).cast("string"), F.lit("}]"))
    parsed = messages.withColumn("_list", F.from_json(listed, _LIST_SCHEMA, _JSON_OPTIONS))
    whole = (F.size("_list") == 2) & (F.get("_list", F.lit(1))[_END] == F.xxhash64(text))
    return parsed.select(*messages.columns, F.explode_outer(F.when(whole, F.slice("_list", 1, 1))).alias("_event"))


def _event_fields() -> list[Column]:
    return [
        parse_event_time("_event.timestamp").alias("event_time"),
        F.col("_event.event_type"),
        F.col("_event.user_id"),
        F.col("_event.product"),
        F.nanvl("_event.price", F.lit(None)).alias("price"),  # the text "NaN" is no price
    ]


def decode_events(messages: DataFrame, keys: list[str] = MESSAGE_KEYS) -> DataFrame:
    """One typed event per message, retries and bad payloads included.

    The payload (UTF-8 JSON) is read with the declared schema; extra fields are
    ignored. A number field that holds anything else is NULL on its own; a text
    field that holds another JSON value gives that value's JSON text. A NULL
    payload or one that is not a single JSON object gives NULL in all five
    fields. ``event_time`` reads the local ISO text as UTC.
    """
    return with_event(messages).select(*keys, *_event_fields())


def distinct_events(messages: DataFrame) -> DataFrame:
    """The events of a stored topic, each once: messages with byte-equal payloads are
    retries of one event."""
    return decode_events(messages.select("payload").distinct(), keys=[])


def whole_events(messages: DataFrame, keys: list[str] = MESSAGE_KEYS) -> DataFrame:
    """Only the messages that hold an event: their payload is one JSON object, whatever its fields."""
    return with_event(messages).where("_event is not null").select(*keys, *_event_fields())


def eventless_messages(messages: DataFrame) -> DataFrame:
    """Messages without a payload or with one that is not one JSON object, payloads unchanged."""
    return with_event(messages).where("_event is null").select(*MESSAGE_KEYS, "payload")


def corrupt_event_records(messages: DataFrame) -> DataFrame:
    """Messages whose payload is present but is not one JSON object
    (truncated or malformed JSON, plain text, empty, an array)."""
    corrupt = with_event(messages).where("payload is not null and _event is null")
    return corrupt.select(*MESSAGE_KEYS, payload_text().alias("payload_text"))


def encode_events(events: DataFrame) -> DataFrame:
    """Events as keyless JSON message values.

    Fields: ``timestamp`` (``yyyy-MM-ddTHH:mm:ss.ffffff`` in UTC),
    ``event_type``, ``user_id``, ``product``, ``price``; NULL fields are
    written as explicit JSON nulls so every message has all five.
    """
    body = F.struct(
        F.col("event_time").alias("timestamp"), "event_type", "user_id", "product", "price"
    )
    opts = {"timestampFormat": EVENT_TIME_TEXT_FORMAT, "timeZone": "UTC", "ignoreNullFields": "false"}
    return events.select(F.to_json(body, opts).cast("binary").alias("value"))


def decode_values(values: DataFrame) -> DataFrame:
    """Decode published message values back into the five event fields."""
    return decode_events(values.withColumnRenamed("value", "payload"), keys=[]).select(*EVENT_FIELDS)


def window_counts(events: DataFrame, length: str = WINDOW_LENGTH) -> DataFrame:
    """Events per event type in tumbling event-time windows ``[start, end)``
    aligned to multiples of ``length`` since the epoch (UTC).

    Events without a time fall in no window; a NULL type is its own group.
    """
    w = F.window("event_time", length)
    return (
        events.where(F.col("event_time").isNotNull())
        .groupBy(w.alias("w"), "event_type")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "event_type",
            "count",
        )
    )


def high_value_alerts(
    events: DataFrame, min_price: float = ALERT_MIN_PRICE, event_type: str = ALERT_EVENT_TYPE
) -> DataFrame:
    """Events of exactly ``event_type`` priced above ``min_price`` (strict).
    Stateless, so it runs in append mode; the event time plays no part."""
    return events.where((F.col("event_type") == F.lit(event_type)) & (F.col("price") > F.lit(min_price)))


def traffic_spikes(counts: DataFrame, min_count: int = SPIKE_MIN_COUNT) -> DataFrame:
    """Window counts above ``min_count`` (strict)."""
    return counts.where(F.col("count") > F.lit(min_count))


def unusual_traffic(
    counts: DataFrame,
    min_count: int = SPIKE_MIN_COUNT,
    factor: float = UNUSUAL_FACTOR,
    windows: int = USUAL_WINDOWS,
) -> DataFrame:
    """Window counts above ``min_count`` and above ``factor`` times what is ``usual`` for
    their event type (both strict): its mean count in the ``windows`` windows before.
    Windows without such events count as 0.

    Time is cut into blocks of ``windows`` windows. A count is needed in its own block and
    the next, so it is sent to both, and no task sorts more than two blocks of a type.
    """
    micros = F.unix_micros("window_start")
    step = F.unix_micros("window_end") - micros
    number = F.floor(micros / step)
    block = F.floor(number / windows)
    dealt = counts.withColumns({"number": number, "own": block}).withColumn("block", F.explode(F.array("own", F.col("own") + 1)))
    before = Window.partitionBy("event_type", "block").orderBy("number").rangeBetween(-windows, -1)
    total = dealt.withColumn("total", F.coalesce(F.sum("count").over(before), F.lit(0))).where("block = own")
    unusual = total.where((F.col("count") > min_count) & (F.col("count") * windows > F.col("total") * factor))
    return unusual.select(*counts.columns, (F.col("total") / windows).alias("usual"))


# ------------------------------------------------------ reference SQL (DuckDB)
# Over a view ``event_messages``; ``payload`` is a BLOB of UTF-8 JSON.

_DECODED_SQL = f"""
WITH m AS (SELECT msg_partition, msg_offset, decode(payload) AS p FROM event_messages),
v AS (SELECT *, CASE WHEN p IS NOT NULL AND json_valid(p) THEN p END AS t FROM m),
o AS (SELECT *, coalesce(json_type(t) = 'OBJECT', false) AS ok FROM v)
SELECT msg_partition, msg_offset,
  CASE WHEN ok AND json_type(t, '$.timestamp') = 'VARCHAR'
        AND regexp_matches(json_extract_string(t, '$.timestamp'), '{EVENT_TIME_PATTERN}')
       THEN TRY_CAST(replace(json_extract_string(t, '$.timestamp'), 'T', ' ') AS TIMESTAMP) END AS event_time,
  CASE WHEN ok THEN json_extract_string(t, '$.event_type') END AS event_type,
  CASE WHEN ok AND json_type(t, '$.user_id') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract(t, '$.user_id') AS BIGINT) END AS user_id,
  CASE WHEN ok THEN json_extract_string(t, '$.product') END AS product,
  CASE WHEN ok AND json_type(t, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(json_extract(t, '$.price') AS DOUBLE) END AS price
FROM o
"""

EVENT_DECODING_SQL = _DECODED_SQL

# Each event once: of messages with equal payloads, any one.
DISTINCT_EVENTS_SQL = f"""
SELECT event_time, event_type, user_id, product, price
FROM ({_DECODED_SQL}) JOIN (SELECT min((msg_partition, msg_offset)) AS f FROM event_messages WHERE payload IS NOT NULL GROUP BY payload)
  ON f = (msg_partition, msg_offset)
"""

EVENT_CORRUPT_RECORDS_SQL = """
WITH m AS (SELECT msg_partition, msg_offset, decode(payload) AS payload_text FROM event_messages)
SELECT * FROM m WHERE payload_text IS NOT NULL
  AND NOT coalesce(json_type(CASE WHEN json_valid(payload_text) THEN payload_text END) = 'OBJECT', false)
"""

EVENT_PUBLISHING_SQL = f"SELECT event_time, event_type, user_id, product, price FROM ({_DECODED_SQL})"

EVENT_WINDOW_COUNTS_SQL = f"""
SELECT time_bucket(INTERVAL 10 SECOND, event_time) AS window_start,
       time_bucket(INTERVAL 10 SECOND, event_time) + INTERVAL 10 SECOND AS window_end,
       event_type, count(*) AS count
FROM ({_DECODED_SQL}) WHERE event_time IS NOT NULL GROUP BY 1, 2, 3
"""

HIGH_VALUE_ALERTS_SQL = f"""
SELECT * FROM ({_DECODED_SQL}) WHERE event_type = 'purchase' AND price > 1500
"""

TRAFFIC_SPIKES_SQL = f"SELECT * FROM ({EVENT_WINDOW_COUNTS_SQL}) WHERE count > 5"

UNUSUAL_TRAFFIC_SQL = f"""
SELECT * FROM (SELECT *, coalesce(sum(count) OVER (PARTITION BY event_type ORDER BY window_start
    RANGE BETWEEN INTERVAL 3600 SECOND PRECEDING AND INTERVAL 10 SECOND PRECEDING), 0) / 360 AS usual FROM ({EVENT_WINDOW_COUNTS_SQL}))
WHERE count > 5 AND count > 3 * usual
"""

EVENT_HISTORY_SQL = f"""
SELECT event_time::DATE AS event_date, event_time, event_type, user_id, product, price
FROM ({_DECODED_SQL}) d JOIN (SELECT min((msg_partition, msg_offset)) AS f FROM event_messages WHERE payload IS NOT NULL GROUP BY payload) ON f = (msg_partition, msg_offset)
WHERE (msg_partition, msg_offset) NOT IN (SELECT (msg_partition, msg_offset) FROM ({EVENT_CORRUPT_RECORDS_SQL}))
"""
