"""Stream sinks that survive restarts.

Append-mode results use Spark's file sink: its metadata log commits each
micro-batch once, so a restarted query never writes an alert twice and
readers of the folder see only committed files. Complete-mode results (a
whole table per micro-batch) are written with ``foreachBatch``, replacing
the target folder; a batch that is re-run after a failure replaces it
again with the same rows, so the final table is exact.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def replace_table_each_batch(path: str, fmt: str = "parquet", options: dict | None = None, then: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function that replaces ``path`` with each batch, or with what
    ``then`` makes of it."""
    opts = dict(options or {})

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = then(batch) if then else batch
        rows.write.format(fmt).mode("overwrite").options(**opts).save(path)

    return write


def with_trigger(writer: DataStreamWriter, trigger: dict | None) -> DataStreamWriter:
    """Apply a trigger given as keyword arguments of ``DataStreamWriter.trigger``
    (``{"availableNow": True}``, ``{"processingTime": "10 seconds"}``);
    ``None`` keeps Spark's default of running micro-batches back to back."""
    return writer.trigger(**trigger) if trigger else writer


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_with_state_on_disk(writer: DataStreamWriter, spark: SparkSession) -> StreamingQuery:
    """Start a query whose state, if any, may grow with its input: RocksDB keeps it on disk
    and not in the executors' heap. If the session names a state store, that one is used,
    and a checkpoint keeps the one it was begun with."""
    if spark.conf.get(STATE_STORE, None):
        return writer.start()
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.start()
    finally:
        spark.conf.unset(STATE_STORE)


def start_append(
    rows: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None,
    name: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    options: dict | None = None,
) -> StreamingQuery:
    """Add each micro-batch to the table at ``path``, or show it with ``fmt="console"``."""
    writer = rows.writeStream.queryName(name).outputMode("append").format(fmt).option("checkpointLocation", checkpoint)
    writer = writer.option("truncate", "false") if fmt == "console" else writer.partitionBy(*partition_by or []).options(**options or {}).option("path", path)
    return start_with_state_on_disk(with_trigger(writer, trigger), rows.sparkSession)


def start_complete(
    result: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None,
    name: str,
    fmt: str = "parquet",
    then: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Replace the table at ``path`` with the whole result after each micro-batch, or show
    it with ``fmt="console"``. ``then`` is a last step that a stream can't do by itself,
    such as a window over the result's rows."""
    options = {"truncate": "false"} if fmt == "console" else {}
    writer = result.writeStream.queryName(name).outputMode("complete").option("checkpointLocation", checkpoint)
    to_console = fmt == "console" and then is None
    writer = writer.format(fmt).options(**options) if to_console else writer.foreachBatch(replace_table_each_batch(path, fmt, options, then))
    return start_with_state_on_disk(with_trigger(writer, trigger), result.sparkSession)
