"""Parquet tables: whole-table replacement and recursive multi-part scans."""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


def write_replace(df: DataFrame, path: str, fmt: str = "parquet", options: dict | None = None) -> str:
    """Write ``df`` to ``path``, replacing whatever table was there.

    Overwrite mode removes every earlier file under the folder as part of the
    job commit, so no row, column or file of a previous write survives.
    """
    df.write.format(fmt).mode("overwrite").options(**(options or {})).save(path)
    return path


def replace_partitions(df: DataFrame, path: str, by: str, fmt: str = "parquet", options: dict | None = None) -> str:
    """Write ``df`` to the table at ``path``, stored by the column ``by``: values of it
    that ``df`` holds are replaced whole, all others stay as they are."""
    df.write.format(fmt).mode("overwrite").options(**(options or {})).option("partitionOverwriteMode", "dynamic").partitionBy(by).save(path)
    return path


def _no_files_error(err: AnalysisException) -> bool:
    cond = (err.getCondition() or "") if hasattr(err, "getCondition") else ""
    text = f"{cond} {err}"
    return "UNABLE_TO_INFER_SCHEMA" in text or "PATH_NOT_FOUND" in text


def scan_parquet_tree(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """Read every ``*.parquet`` file below ``path``, at any depth.

    Other files (markers, notes, checksums) are ignored. Parts are combined by
    column name; a column missing from a part reads as NULL. Returns ``None``
    and logs the folder as skipped when it holds no Parquet file.
    """
    reader = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .option("mergeSchema", "true")
    )
    if schema is not None:
        reader = reader.schema(schema)
    try:
        df = reader.parquet(path)
    except AnalysisException as err:
        if _no_files_error(err):
            log.warning("skipped %s: no parquet files", path)
            return None
        raise
    if schema is not None and not df.inputFiles():
        log.warning("skipped %s: no parquet files", path)
        return None
    return df
