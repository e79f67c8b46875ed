"""Mix the sources of a corpus to target weights by systematic sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.storage import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[int] = (5, 2, 1), most: int = 3) -> DataFrame:
    """The words that each source should give: ``source, source_no, source_size,
    target`` from rows of ``source, size``.

    The sources, by code point and null last, take the weights in turn, repeating
    them, and share the words of the whole corpus. A target stops at ``most`` times
    its source's size; what is over goes to the others by weight, until none is
    above. That fixed point is ``min(most * size, level * weight)`` for one level
    common to all sources: taking sources in the order in which they fill up, the
    level is the largest share per weight left over by those before.

    The windows run over one row per source; the mix needs a weight for each, so
    the sources are a list that people keep, not data that grows with the corpus.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy("full_at", "source_no")
    everything = Window.partitionBy()
    turn = F.element_at(F.array(*[F.lit(w) for w in weights]), (F.col("source_no") % len(weights) + 1).cast("int"))
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(by_name) - 1)
        .withColumn("weight", turn)
        .withColumn("full_at", most * F.col("source_size") / F.col("weight"))
        .withColumn("filled", F.coalesce(F.sum(most * F.col("source_size")).over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("left", F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", F.max((F.sum("source_size").over(everything) - F.col("filled")) / F.col("left")).over(everything))
        .withColumn("target", F.least(most * F.col("source_size").cast("double"), F.col("level") * F.col("weight")))
        .select("source", "source_no", "source_size", "target")
    )


def mix_plan(
    documents: DataFrame,
    weights: Sequence[int] = (5, 2, 1),
    most: int = 3,
    seed: int = 0,
    classes_per_doubling: int = 16,
    salts: int = 64,
) -> DataFrame:
    """How often the mix takes each document: ``doc_id, size, source_size, target,
    copies``, one row for each row of ``documents (doc_id, text, source)``.

    Every document of a source is expected ``target / source_size`` times. Laying
    these expected copies end to end and adding one random offset per source, a
    document is taken once for each whole number that its stretch crosses. The
    documents lie in the order of their size, so that the words taken keep close
    to the target too, not just the number of documents.

    The running position comes in two parts, so that no task holds a whole source:
    the documents before a cell (a source's documents of about one size, spread
    over ``salts`` by their id), from the small table of cell counts, and the
    position within the cell.

    A null text has size 0, a null source is a source of its own, and an empty
    table gives an empty plan. Repeated rows are counted and taken one by one.
    Other columns of ``documents`` are ignored. The same rows and seed give the
    same plan.
    """
    sizes = cut_lineage(
        documents.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    )
    sources = cut_lineage(source_targets(sizes, weights, most))
    offset = F.pmod(F.xxhash64(F.lit(seed), "source_no"), F.lit(1 << 30)) / (1 << 30)
    placed = (
        sizes.join(sources.withColumn("offset", offset), sizes.source.eqNullSafe(sources.source))
        .drop("source")
        .withColumn("size_class", F.floor(F.log2(F.col("size") + 1) * classes_per_doubling).cast("int"))
        .withColumn("order", F.xxhash64(F.lit(seed), "doc_id"))
        .withColumn("salt", F.pmod("order", F.lit(salts)).cast("int"))
    )
    cell = ["source_no", "size_class", "salt"]
    before = Window.partitionBy("source_no").orderBy("size_class", "salt").rowsBetween(Window.unboundedPreceding, -1)
    cells = placed.groupBy(*cell).agg(F.count("*").alias("n")).select(*cell, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy(*cell).orderBy("size", "order", "doc_id"))
    expected = F.col("target") / F.col("source_size")

    def crossed(position: Column) -> Column:
        return F.floor(F.col("offset") + position * expected)

    return (
        placed.withColumn("within", within)
        .join(cells, cell)
        .withColumn("position", F.col("before") + F.col("within"))
        .withColumn("copies", F.when(F.col("source_size") > 0, F.least(crossed(F.col("position")) - crossed(F.col("position") - 1), F.lit(most))).otherwise(0))
        .select("doc_id", "size", "source_size", "target", F.col("copies").cast("long").alias("copies"))
    )


def mix_sources(documents: DataFrame, **options) -> DataFrame:
    """The mixed corpus: every row of ``documents`` as often as ``mix_plan`` takes
    it, with all its columns. Rows that share a ``doc_id``, or have none, are taken
    equally often."""
    times = mix_plan(documents, **options).groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    rows = documents.select(F.struct("*").alias("document"))
    return (
        rows.join(times, rows.document.doc_id.eqNullSafe(times.doc_id))
        .select("document", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
        .select("document.*")
    )
