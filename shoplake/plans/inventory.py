"""What each lake layer holds: top-level tables or files and their sizes."""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.sources.lake import LAYERS, Lake

INVENTORY_SCHEMA = "layer string, table_name string, present boolean, bytes bigint"


def _without_scheme(path: str) -> str:
    return re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "", path).rstrip("/")


def layer_inventory(spark: SparkSession, lake: Lake, layer: str) -> DataFrame:
    """Top-level names under one layer with the total size of their files.

    Files are listed with the ``binaryFile`` source reading only ``path`` and
    ``length``, so no file content is read. Hidden files and markers
    (``_SUCCESS``, ``.crc``) are not counted. A missing layer gives one row
    with ``present`` false.
    """
    root = lake.layer_path(layer)
    try:
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .options(**lake.options)
            .load(root)
            .select("path", "length")
        )
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([(layer, None, False, None)], INVENTORY_SCHEMA)
    marker = f"{_without_scheme(root)}/"
    rel = F.substring(F.col("path"), F.instr(F.col("path"), marker) + len(marker), 1 << 30)
    return (
        files.groupBy(F.split(rel, "/")[0].alias("table_name"))
        .agg(F.sum("length").alias("bytes"))
        .select(F.lit(layer).alias("layer"), "table_name", F.lit(True).alias("present"), "bytes")
    )


def lake_inventory(spark: SparkSession, lake: Lake, layers=LAYERS) -> DataFrame:
    out = None
    for layer in layers:
        part = layer_inventory(spark, lake, layer)
        out = part if out is None else out.unionByName(part)
    return out
