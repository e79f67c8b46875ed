"""The shop activity topic as batch and streaming DataFrames.

Messages have the columns of a Kafka record, renamed: ``msg_partition``,
``msg_offset``, ``broker_time``, ``topic``, ``msg_key`` and ``payload``.
In production the topic is read with Spark's ``kafka`` source; a folder of
stored messages (Parquet) serves the same role with the file source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.sources.tables import EVENT_MESSAGE_SCHEMA


def messages_from_kafka(records: DataFrame) -> DataFrame:
    """Rename the columns of Spark's Kafka source to the message columns."""
    return records.select(
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("broker_time"),
        F.col("topic"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("payload"),
    )


def read_topic_stream(
    spark: SparkSession,
    location: str | None = None,
    fmt: str = "parquet",
    options: dict | None = None,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the topic from its first message.

    With ``fmt="kafka"`` the options name the brokers and topic
    (``kafka.bootstrap.servers``, ``subscribe``) and ``startingOffsets``
    defaults to ``earliest``. Otherwise ``location`` is a folder of stored
    messages read with a declared schema; ``glob`` limits which files count.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("startingOffsets", "earliest")
        return messages_from_kafka(spark.readStream.format("kafka").options(**opts).load())
    reader = spark.readStream.format(fmt).schema(EVENT_MESSAGE_SCHEMA).options(**opts)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(location)


def publish_messages(
    messages: DataFrame,
    location: str | None = None,
    fmt: str = "parquet",
    topic: str | None = None,
    options: dict | None = None,
) -> None:
    """Append keyless messages (a binary ``value`` column) to a topic.

    With ``fmt="kafka"`` they go to ``topic`` on the brokers named in the
    options; otherwise they are appended to the folder ``location``.
    """
    out = messages.select(F.lit(None).cast("binary").alias("key"), F.col("value"))
    writer = out.write.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        writer.option("topic", topic).save()
    else:
        writer.mode("append").save(location)


def read_published(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    """Read back messages appended by ``publish_messages`` to a folder."""
    return spark.read.format(fmt).schema("key binary, value binary").load(location)
