"""Prove that every document of a dataset is unchanged, by a tree of hashes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.storage import cut_lineage

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
#: A node with more leaves beneath it is stored several times, once for so many of them,
#: so that the leaves of a large source don't all meet in one row.
LEAVES_PER_COPY = 5_000

# Each step takes the leaves past all levels that a stored node spans, and appends the
# siblings on the way as a row of its own, so that the rows that climb stay small.
CLIMB_SQL = """
WITH RECURSIVE climb AS (
  SELECT source_tree, number, doc_id, leaf, 0 AS step, level, tree, at, copies, folded, siblings, CAST(NULL AS string) AS subroot FROM {leaves}
  UNION ALL
  SELECT c.source_tree, c.number, NULL, NULL, c.step + 1, n.up_level, n.up_tree, n.up_at, n.up_copies,
         aggregate(n.siblings, c.folded, (h, s) -> unhex(sha2(lower(hex(concat(s.before, h, s.after))), 256))),
         aggregate(n.siblings, X'', (p, s) -> concat(p, s.before, s.after)),
         n.subroot
  FROM climb c JOIN {nodes} n
    ON n.level = c.level AND n.tree = c.tree AND n.at = c.at AND n.copy = c.number % c.copies
)
SELECT max(doc_id) AS doc_id, max(leaf) AS leaf, max(subroot) AS subroot,
       sha2(lower(hex(aggregate(array_sort(collect_list(struct(step, siblings))), X'', (p, s) -> concat(p, s.siblings)))), 256) AS proof_sha256,
       lower(hex(max_by(folded, step))) AS folded_root
FROM (SELECT * FROM climb LIMIT ALL) GROUP BY source_tree, number
"""


def row_hash(columns: dict[str, Column]) -> Column:
    """The hash of some values in order, each with its length, so that no two lists of
    values give the same bytes. A null is a dash."""
    parts = [F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")), F.lit("-")) for c in columns.values()]
    return F.sha2(F.concat(*parts), 256)


def numbered_leaves(hashed: DataFrame) -> DataFrame:
    """``hashed (source, doc_id, leaf, altered)`` with the number ``tree`` of each
    source, its ``size`` and the place ``at`` of each leaf in it.

    Rows are sorted over all tasks. A place is the one within the task's stretch of the
    source plus the rows in earlier tasks, from a table of one row per task and source."""
    ordered = hashed.repartitionByRange(F.col("source").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), "leaf", "altered")
    ordered = cut_lineage(ordered.sortWithinPartitions(F.col("source").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), "leaf", "altered"))
    placed = ordered.withColumn("task", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id())
    earlier = Window.partitionBy("source").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    stretches = (
        placed.groupBy("source", "task")
        .agg(F.count("*").alias("n"), F.min("row").alias("first"))
        .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .withColumn("size", F.sum("n").over(Window.partitionBy("source")))
        .withColumn("tree", F.dense_rank().over(Window.orderBy(F.col("source").asc_nulls_first())) - 1)
        .withColumnsRenamed({"source": "of", "task": "in"})
    )
    here = (placed.task == F.col("in")) & placed.source.eqNullSafe(F.col("of"))
    return placed.join(stretches, here).select("tree", (F.col("row") - F.col("first") + F.col("before")).alias("at"), "size", "doc_id", "leaf", "altered")


def joined_blocks(nodes: DataFrame, fan_out: int, levels: int) -> DataFrame:
    """The trees of ``nodes (tree, at, size, weight, hash, ...)`` over up to ``levels``
    levels, in blocks of ``fan_out ** levels`` neighbours: ``tree, up_at, up_size, weight,
    top``, the block's ``rows`` and the hashes ``below`` the top, level by level. ``size``
    counts the nodes of a tree, of which there must be more than one."""
    width = fan_out**levels
    own = [c for c in nodes.columns if c not in ("tree", "size")]
    blocks = nodes.groupBy("tree", "size", F.floor(F.col("at") / width).alias("up_at")).agg(
        F.array_sort(F.collect_list(F.struct(*own))).alias("rows"), F.sum("weight").alias("weight")
    )
    needed = sum(((F.col("size") > fan_out**k).cast("int") for k in range(levels)), F.lit(0))

    def next_level(so_far: Column, _: Column) -> Column:
        hashes = so_far["hashes"]
        parents = F.transform(F.sequence(F.lit(0), F.floor((F.size(hashes) - 1) / fan_out).cast("int")), lambda n: F.sha2(F.array_join(run(hashes, n, fan_out), ""), 256))
        return F.struct(parents.alias("hashes"), F.concat(so_far["below"], F.array(hashes)).alias("below"))

    start = F.struct(F.col("rows.hash").alias("hashes"), F.array().cast("array<array<string>>").alias("below"))
    built = blocks.withColumn("built", F.aggregate(F.sequence(F.lit(1), needed), start, next_level))
    return built.select("tree", "up_at", F.ceil(F.col("size") / width).alias("up_size"), "weight", F.get("built.hashes", F.lit(0)).alias("top"), "rows", "built.below")


def run(hashes: Column, n: Column, fan_out: int) -> Column:
    """The hashes that are joined to the ``n``-th of the next level."""
    return F.slice(hashes, (n * fan_out + 1).cast("int"), F.lit(fan_out))


def members(fan_out: int) -> Column:
    """The rows of a block with their ``siblings`` on each level, before and after."""

    def siblings(i: Column) -> Column:
        def at_level(hashes: Column, k: Column) -> Column:
            place = F.floor(i / F.pow(F.lit(fan_out), k))
            others, here = run(hashes, F.floor(place / fan_out), fan_out), (place % fan_out).cast("int")
            joined = lambda x: F.unhex(F.array_join(x, ""))
            return F.struct(joined(F.slice(others, F.lit(1), here)).alias("before"), joined(F.slice(others, here + 2, F.lit(fan_out))).alias("after"))

        return F.transform("below", at_level)

    return F.explode(F.transform("rows", lambda row, i: F.struct(row.alias("row"), siblings(i).alias("siblings")))).alias("m")


def copies(weight: Column | str) -> Column:
    return F.ceil((F.col(weight) if isinstance(weight, str) else weight) / LEAVES_PER_COPY)


def dataset_proofs(documents: DataFrame, altered: dict[str, Column] | None = None, columns: Sequence[str] = COLUMNS, fan_out: int = 3, levels: int = 4) -> DataFrame:
    """One row for each of ``documents``: ``doc_id``, ``leaf`` (the hash of its
    ``columns``), ``subroot`` (of its source), ``root`` (of the dataset), ``proof_sha256``
    (the hash of all siblings from leaf to root), ``folded_root`` (the root that the row
    leads to) and ``verified``, whether that is the root.

    ``altered`` gives new values of some columns, as found in a copy of the dataset. The
    tree is built from the original rows; ``folded_root`` starts from the altered ones.

    The leaves of each source stand in the order of ``doc_id``. Each ``fan_out``
    neighbours are joined to one hash, level by level until one is left. The sources, null
    first, are joined in the same way.

    Levels are stored as rows that link to their parents. A stored row spans ``levels``
    levels and holds the siblings on the way, so that the recursive query which takes all
    leaves to the root has few steps.

    Null and empty values give different hashes. Rows with one ``doc_id`` or none, and
    equal rows, are leaves of their own. An empty table gives no rows. Other columns are
    ignored.
    """
    original = {c: F.col(c) for c in columns}
    changed = F.nullif(row_hash(original | (altered or {})), F.col("leaf"))
    hashed = cut_lineage(documents.withColumn("leaf", row_hash(original)).select("doc_id", "source", "leaf", changed.alias("altered")))
    leaves = cut_lineage(numbered_leaves(hashed))
    n_trees, largest = leaves.agg(F.coalesce(F.max("tree") + 1, F.lit(0)), F.coalesce(F.max("size"), F.lit(0))).first()
    width, n_levels = fan_out**levels, 1
    while width**n_levels < largest:
        n_levels += 1

    # Above the last level of the sources, tree 0 joins their subroots.
    ends = F.col("up_size") == 1
    above = lambda level: [
        F.when(ends, n_levels).otherwise(level + 1).alias("up_level"),
        F.when(ends, 0).otherwise(F.col("tree")).cast("int").alias("up_tree"),
        F.when(ends, F.col("tree")).otherwise(F.col("up_at")).cast("long").alias("up_at"),
        copies("weight").alias("up_copies"),
    ]
    appended = F.aggregate("m.siblings", F.lit(b""), lambda p, s: F.concat(p, s["before"], s["after"]))
    digest = F.unhex(F.coalesce("m.row.altered", "m.row.hash"))
    folded = F.aggregate("m.siblings", digest, lambda h, s: F.unhex(F.sha2(F.lower(F.hex(F.concat(s["before"], h, s["after"]))), 256)))
    climbing = ["source_tree", "number", "doc_id", "leaf", "level", "tree", "at", "copies", "folded", "siblings"]
    single = leaves.where("size = 1")
    subroots = single.select("tree", F.lit(1).cast("long").alias("weight"), F.col("leaf").alias("hash"))
    start = single.select("tree", "at", "doc_id", "leaf", F.lit(n_levels), F.lit(0), F.col("tree").cast("long"), F.lit(1).cast("long"), F.unhex(F.coalesce("altered", "leaf")), F.lit(b"")).toDF(*climbing)

    rows, nodes = leaves.where("size > 1").select("tree", "at", "size", F.lit(1).cast("long").alias("weight"), F.col("leaf").alias("hash"), "doc_id", "altered"), []
    for level in range(n_levels):
        blocks = cut_lineage(joined_blocks(rows, fan_out, levels))
        linked = blocks.select(F.lit(level).alias("level"), "tree", *above(level), members(fan_out))
        if level:
            nodes.append(linked.select("level", "tree", "m.row.at", "m.row.weight", "m.siblings", "up_level", "up_tree", "up_at", "up_copies", F.lit(None).cast("string").alias("subroot")))
        else:
            start = start.union(linked.select("tree", "m.row.at", "m.row.doc_id", "m.row.hash", "up_level", "up_tree", "up_at", "up_copies", folded, appended))
        subroots = subroots.union(blocks.where(ends).select("tree", "weight", "top"))
        rows = blocks.where(~ends).select("tree", F.col("up_at").alias("at"), F.col("up_size").alias("size"), "weight", F.col("top").alias("hash"))

    root, level = subroots.select(F.lit(0).alias("tree"), F.col("tree").cast("long").alias("at"), F.lit(n_trees).cast("long").alias("size"), "weight", "hash"), n_levels
    while True:
        if n_trees > 1:
            blocks = cut_lineage(joined_blocks(root, fan_out, levels))
            up = [F.when(~ends, c) for c in (F.lit(level + 1), F.lit(0), F.col("up_at"), copies("weight"))]
            linked = blocks.select(F.lit(level).alias("level"), "tree", *up, members(fan_out)).toDF("level", "tree", "up_level", "up_tree", "up_at", "up_copies", "m")
            root = blocks.select("tree", F.col("up_at").alias("at"), F.col("up_size").alias("size"), "weight", F.col("top").alias("hash"))
        else:  # one source: its subroot is the root
            none = F.array().cast("array<struct<before: binary, after: binary>>").alias("siblings")
            linked = root.select(F.lit(level).alias("level"), "tree", *[F.lit(None).cast("int").alias(c) for c in ("up_level", "up_tree", "up_at", "up_copies")], F.struct(F.struct("at", "weight", "hash").alias("row"), none).alias("m"))
        subroot = F.col("m.row.hash") if level == n_levels else F.lit(None).cast("string")
        nodes.append(linked.select("level", "tree", "m.row.at", "m.row.weight", "m.siblings", "up_level", "up_tree", "up_at", "up_copies", subroot.alias("subroot")))
        n_trees, level = -(-n_trees // width), level + 1
        if n_trees <= 1:
            break

    stored = nodes[0]
    for more in nodes[1:]:
        stored = stored.union(more)
    stored = cut_lineage(stored.withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), copies("weight") - 1))))
    whole = root.select("hash").scalar()
    proven = documents.sparkSession.sql(CLIMB_SQL, leaves=start, nodes=stored)
    return proven.select("doc_id", "leaf", "subroot", whole.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == whole).alias("verified"))
