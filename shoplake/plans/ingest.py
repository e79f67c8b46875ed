"""Sources and bronze: land the raw exports unchanged.

``upload_source`` puts an export into the ``sources`` layer as delivered.
``land_bronze`` copies a source into ``bronze`` as uncleaned text plus the
name of the file each line came from, replacing the previous copy, so a
rerun never doubles a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.plans.counts import table_counts
from shoplake.sources.csv import read_csv_text, write_csv_text
from shoplake.sources.lake import Lake

CUSTOMERS = "customers"
PURCHASES = "purchases"


def upload_source(export: DataFrame, lake: Lake, name: str, source_format: str = "parquet") -> str:
    """Store a raw export in the ``sources`` layer, replacing an earlier one."""
    if source_format == "csv":
        return write_csv_text(export, lake.path("sources", name), lake.options)
    return lake.write(export, "sources", name)


def read_source(spark: SparkSession, lake: Lake, name: str, source_format: str = "parquet", columns=None) -> DataFrame:
    """A source as a table of text columns, with ``source_file``.

    Values in CSV files may hold line breaks, so each such file is read by one task: keep
    large exports in many files. An empty CSV value is read as null."""
    path = lake.path("sources", name)
    if source_format == "csv":
        df = read_csv_text(spark, path, columns=columns, multi_line=True, options=lake.options)
    else:
        df = spark.read.format(source_format).options(**lake.options).load(path)
    text = [F.col(f"`{c}`").cast("string").alias(c) for c in df.columns]
    return df.select(*text, F.col("_metadata.file_name").alias("source_file"))


def land_bronze(spark: SparkSession, lake: Lake, name: str, source_format: str = "parquet", columns=None) -> str:
    """Copy one source into bronze: every line, nothing trimmed or dropped."""
    return lake.write(read_source(spark, lake, name, source_format, columns), "bronze", name)


def bronze_ingestion(spark: SparkSession, lake: Lake, source_format: str = "parquet") -> DataFrame:
    """Land the customer and purchase sources; one row per source with the
    number of lines landed."""
    landed = []
    for name in (CUSTOMERS, PURCHASES):
        landed.append(((name,), land_bronze(spark, lake, name, source_format)))
    return table_counts(spark, landed, ["source"], lake.fmt, lake.options)


# Reference SQL (DuckDB): every source line is landed.
BRONZE_INGESTION_SQL = """
SELECT 'customers' AS source, count(*) AS rows FROM raw_customers
UNION ALL SELECT 'purchases', count(*) FROM raw_purchases
"""
