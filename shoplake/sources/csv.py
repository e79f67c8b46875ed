"""CSV exports read as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Files with quoted line breaks are read by one task each, so none gets more lines than this.
LINES_PER_FILE = 500_000


def read_csv_text(
    spark: SparkSession,
    path: str,
    columns: list[str] | None = None,
    multi_line: bool = False,
    options: dict | None = None,
) -> DataFrame:
    """Read headed UTF-8 CSV files into a table of text columns.

    Nothing is inferred, converted or trimmed: column names come from the
    header and every value stays text, leading and trailing spaces included.
    With ``columns`` the schema is declared as that many text columns, which
    also avoids the extra pass over the data that header inspection needs.
    A quote within a quoted value is doubled, as in standard CSV.
    ``multi_line`` allows quoted values containing line breaks, at the cost
    of reading each file in one task.
    """
    reader = (
        spark.read.option("header", "true")
        .option("encoding", "UTF-8")
        .option("inferSchema", "false")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("multiLine", str(multi_line).lower())
        .options(**(options or {}))
    )
    if columns:
        reader = reader.schema(", ".join(f"`{c}` string" for c in columns))
    return reader.csv(path)


def write_csv_text(df: DataFrame, path: str, options: dict | None = None) -> str:
    """Write a text table as headed UTF-8 CSV, quoting where needed and keeping
    leading and trailing spaces (Spark trims them on write by default). No file
    gets more than ``LINES_PER_FILE`` lines, unless ``options`` say otherwise."""
    (
        df.write.mode("overwrite")
        .option("header", "true")
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("maxRecordsPerFile", LINES_PER_FILE)
        .options(**(options or {}))
        .csv(path)
    )
    return path
