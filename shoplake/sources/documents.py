"""Document collections: one flat document per table row.

A store is a Spark data source plus its options. In production this is a
document database connector (for example ``format="mongodb"`` with
``connection.uri`` and ``database`` options, one collection per table); the
default writes each collection as a folder of JSON lines under ``root``,
which any Hadoop file system can hold.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.functions.nulls import nan_to_null

# The document store's own id field, never part of served data.
DOCUMENT_ID = "_id"


@dataclass(frozen=True)
class DocumentStore:
    root: str | None = None
    fmt: str = "json"
    options: dict = field(default_factory=dict)

    def _target(self, collection: str) -> dict:
        if self.fmt in ("json", "parquet", "orc", "csv", "text"):
            if not self.root:
                raise ValueError("a file-based document store needs a root folder")
            return {"path": f"{self.root.rstrip('/')}/{collection}"}
        return {"collection": collection}

    def write(self, docs: DataFrame, collection: str) -> None:
        """Replace the collection with ``docs``; an empty frame empties it."""
        target = self._target(collection)
        # A document has every field of its table, null ones too.
        options = {"ignoreNullFields": "false"} | self.options if self.fmt == "json" else self.options
        writer = docs.write.format(self.fmt).mode("overwrite").options(**options)
        if "path" in target:
            writer.save(target["path"])
        else:
            writer.options(**target).save()

    def read(self, spark: SparkSession, collection: str, schema: T.StructType | str | None = None) -> DataFrame:
        """The whole collection, with no filter."""
        target = self._target(collection)
        reader = spark.read.format(self.fmt).options(**self.options)
        if schema is not None:
            reader = reader.schema(schema)
        if "path" in target:
            return reader.load(target["path"])
        return reader.options(**target).load()


def to_documents(df: DataFrame) -> DataFrame:
    """Make a table safe for a JSON document store, choosing by declared type.

    Dates become ``yyyy-MM-dd`` text and timestamps ISO text; NaN in float
    columns becomes NULL. Text is never reinterpreted, so a product named
    ``2024-01`` stays text.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = nan_to_null(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def drop_document_id(df: DataFrame) -> DataFrame:
    """Hide the store's own id field from served rows."""
    return df.drop(DOCUMENT_ID)
