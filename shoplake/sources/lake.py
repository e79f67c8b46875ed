"""The layered lake: ``<root>/<layer>/<table>`` on any Hadoop file system.

Layers are ``sources`` (raw exports as delivered), ``bronze`` (uncleaned
text plus the source file name), ``silver`` (typed, cleaned, joined) and
``gold`` (marts). The root and any storage options come from the caller.
Options are passed to every read and write; Spark hands keys such as
``fs.s3a.endpoint`` or ``fs.s3a.path.style.access`` to the Hadoop file
system of that read or write, so a lake on an S3-compatible store needs no
session-wide setting.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shoplake.sources.parquet import replace_partitions, write_replace

LAYERS = ("sources", "bronze", "silver", "gold")


@dataclass(frozen=True)
class Lake:
    root: str
    fmt: str = "parquet"
    options: dict = field(default_factory=dict)

    def path(self, layer: str, table: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS}")
        return f"{self.root.rstrip('/')}/{layer}/{table}"

    def layer_path(self, layer: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}"

    def write(self, df: DataFrame, layer: str, table: str) -> str:
        """Replace ``layer/table`` with ``df``."""
        return write_replace(df, self.path(layer, table), self.fmt, self.options)

    def read(self, spark: SparkSession, layer: str, table: str) -> DataFrame:
        return spark.read.format(self.fmt).options(**self.options).load(self.path(layer, table))

    def write_partitions(self, df: DataFrame, layer: str, table: str, by: str) -> str:
        """Replace those parts of ``layer/table``, stored by ``by``, that ``df`` has rows for."""
        return replace_partitions(df, self.path(layer, table), by, self.fmt, self.options)

    def read_or_empty(self, spark: SparkSession, layer: str, table: str, schema: str) -> DataFrame:
        """The table, or no rows if it was never written."""
        try:
            return spark.read.format(self.fmt).options(**self.options).schema(schema).load(self.path(layer, table))
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            return spark.createDataFrame([], schema)
