"""Drop lines that many documents repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.storage import cut_lineage

SPACES = " \t\n\x0b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """The line without white space at its ends, and with A-Z in lower case. Lines
    of ASCII only, most of them, take the faster ``lower``."""
    bare = F.btrim(line, F.lit(SPACES))
    return F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, UPPER.lower()))


def drop_repeated_lines(documents: DataFrame, min_length: int = 20, min_documents: int = 3) -> DataFrame:
    """``documents`` with the repeated lines taken out of ``text``, and the columns
    ``n_lines`` (before dropping) and ``n_dropped``.

    A line whose key has at least ``min_length`` code points and occurs in at least
    ``min_documents`` documents stays only in the document with the largest
    ``doc_id`` that holds it; there all its occurrences stay.

    Only lines long enough to be dropped are shuffled, as 128-bit hashes with
    their positions. The positions to drop come back to the texts, which are shuffled once.

    A null text counts as one empty line and comes back empty. Rows with one
    ``doc_id`` count as one document when lines are counted, and so do rows
    without any. Columns named like the added ones are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    row = F.xxhash64("doc_id", "text")
    lines = cut_lineage(
        documents.select("doc_id", row.alias("row"), F.posexplode(F.split(text, "\n")).alias("pos", "line"))
        .withColumn("key", line_key(F.col("line")))
        .withColumn("long", F.length("key") >= min_length)
        .select("doc_id", "row", "pos", F.when(F.col("long"), F.xxhash64("key")).alias("h1"), F.when(F.col("long"), F.xxhash64(F.lit(1), "key")).alias("h2"))
    ).where("h1 is not null")  # after storing, so that keys are made once
    # Stored too, so that Spark knows its size and can split a very common line in the join.
    repeated = cut_lineage(
        lines.select("h1", "h2", "doc_id")
        .distinct()
        .groupBy("h1", "h2")
        .agg(F.count("*").alias("found_in"), F.max("doc_id").alias("keeper"))
        .where(F.col("found_in") >= min_documents)
    )
    decisions = (
        lines.join(repeated, ["h1", "h2"])
        .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("doc_id").alias("id"), F.col("row").alias("of"))
        .agg(F.array_sort(F.collect_set("pos")).alias("dropped"))
    )
    rows = documents.select(F.struct("*").alias("document"), F.col("doc_id"), row.alias("row"), F.split(text, "\n").alias("split"))
    # What stays are the stretches between dropped lines.
    starts = F.concat(F.array(F.lit(0)), F.transform("dropped", lambda pos: pos + 1))
    ends = F.concat("dropped", F.array(F.size("split")))
    kept = F.flatten(F.zip_with(starts, ends, lambda start, end: F.slice("split", start + 1, end - start)))
    joined = rows.join(decisions, (rows.row == decisions.of) & rows.doc_id.eqNullSafe(decisions.id), "left")
    new = {
        "text": F.array_join(F.when(F.col("dropped").isNull(), F.col("split")).otherwise(kept), "\n"),
        "n_lines": F.size("split").cast("long"),
        "n_dropped": F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long"),
    }
    names = [c for c in documents.columns if c not in ("n_lines", "n_dropped")] + ["n_lines", "n_dropped"]
    return joined.select(*[new[c].alias(c) if c in new else F.col("document")[c].alias(c) for c in names])
