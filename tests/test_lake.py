"""Lake storage, multi-part scans, inventory, CSV text and document stores."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException

from shoplake.plans import inventory, publish
from shoplake.plans.flow import LAKE_TABLES, run_batch_flow
from shoplake.sources import tables
from shoplake.sources.csv import read_csv_text, write_csv_text
from shoplake.sources.documents import DocumentStore, drop_document_id, to_documents
from shoplake.sources.lake import Lake
from shoplake.sources.parquet import scan_parquet_tree, write_replace


def test_replace_write_leaves_nothing_of_the_old_table(spark, scratch):
    target = f"{scratch}/t"
    write_replace(spark.createDataFrame([(i, "old") for i in range(50)], "a int, b string").repartition(5), target)
    write_replace(spark.createDataFrame([(1,)], "c int"), target)
    back = spark.read.parquet(target)
    assert back.columns == ["c"] and back.count() == 1


def test_multipart_scan_reads_nested_parts_and_skips_other_files(spark, scratch):
    root = f"{scratch}/stats"
    spark.createDataFrame([(1, "a")], "id int, v string").write.parquet(root)
    spark.createDataFrame([(2, "b"), (3, "c")], "id int, v string").write.parquet(f"{root}/x/y")
    spark.createDataFrame([(4,)], "id int").write.parquet(f"{root}/z")
    with open(f"{root}/README.txt", "w") as fh:
        fh.write("made-up note that is not a table\n")
    df = scan_parquet_tree(spark, root)
    assert sorted(tuple(r) for r in df.select("id", "v").collect()) == [(1, "a"), (2, "b"), (3, "c"), (4, None)]
    os.makedirs(f"{scratch}/empty/sub")
    assert scan_parquet_tree(spark, f"{scratch}/empty") is None


def test_inventory_reports_missing_layers(spark, scratch):
    lake = Lake(f"{scratch}/lake")
    lake.write(spark.createDataFrame([(i,) for i in range(100)], "a int"), "silver", "t1")
    lake.write(spark.createDataFrame([], "a int"), "silver", "t0")
    rows = {(r.layer, r.table_name): r for r in inventory.lake_inventory(spark, lake).collect()}
    assert rows[("silver", "t1")].present and rows[("silver", "t1")].bytes > 0
    for layer in ("sources", "bronze", "gold"):
        assert rows[(layer, None)].present is False and rows[(layer, None)].bytes is None


def test_csv_text_keeps_spaces_and_types(spark, scratch):
    # Made-up export lines with padding, quotes and commas.
    rows = [(" 1 ", "a,b", '"q"'), ("2", "  lead", "trail  "), (None, "x", "")]
    df = spark.createDataFrame(rows, "id string, s string, t string")
    write_csv_text(df, f"{scratch}/csv")
    back = read_csv_text(spark, f"{scratch}/csv")
    assert back.dtypes == [("id", "string"), ("s", "string"), ("t", "string")]
    got = sorted((tuple(r) for r in back.collect()), key=str)
    assert got == sorted([(" 1 ", "a,b", '"q"'), ("2", "  lead", "trail  "), (None, "x", None)], key=str)


def test_documents_round_trip(spark, scratch):
    df = spark.createDataFrame(
        [(dt.date(2025, 1, 1), float("nan"), "2024-01"), (None, 2.5, "Lamp")], "month date, growth double, product string"
    )
    store = DocumentStore(root=f"{scratch}/docs")
    docs = to_documents(df)
    store.write(docs, "growth")
    back = drop_document_id(store.read(spark, "growth", docs.schema))
    assert sorted((tuple(r) for r in back.collect()), key=str) == sorted(
        [("2025-01-01", None, "2024-01"), (None, 2.5, "Lamp")], key=str
    )
    store.write(docs.limit(0), "growth")
    assert store.read(spark, "growth", docs.schema).count() == 0


def test_publish_fails_on_a_missing_table(spark, scratch):
    lake = Lake(f"{scratch}/lake")
    store = DocumentStore(root=f"{scratch}/docs")
    with pytest.raises(AnalysisException):
        publish.publish_gold(spark, lake, store, tables=("revenue_by_country",))


def test_file_store_needs_a_root():
    with pytest.raises(ValueError):
        DocumentStore().write(None, "x")


def test_no_csv_file_grows_with_the_table(spark, scratch):
    write_csv_text(spark.range(0, 1_200_000, 1, 1).selectExpr("cast(id as string) a"), f"{scratch}/long")
    back = read_csv_text(spark, f"{scratch}/long", multi_line=True)
    per_file = [r["count"] for r in back.groupBy("_metadata.file_name").count().collect()]
    assert sum(per_file) == 1_200_000 and max(per_file) <= 500_000


def test_csv_exports_give_the_same_lake_as_parquet(spark, scratch):
    # Made up for the test: quotes, commas, line breaks and missing values.
    customers = spark.createDataFrame(
        [("1", 'Ann "A", b', "a@x.org", "2024-01-05", "Peru"), ("2", "Bo\nLi", "b@x.org", "2024-02-05", None), ("3", None, None, None, " Chad ")],
        ", ".join(f"{c} string" for c in tables.CUSTOMER_EXPORT_COLUMNS),
    )
    purchases = spark.createDataFrame(
        [("10", "1", "2025-01-05 10:00:00", "5.00", 'a "b", c'), ("11", "2", "2025-02-05 10:00:00", "7.50", "d\ne"), ("12", "2", None, None, "f")],
        ", ".join(f"{c} string" for c in tables.PURCHASE_EXPORT_COLUMNS),
    )
    lakes = {fmt: Lake(f"{scratch}/{fmt}") for fmt in ("parquet", "csv")}
    for fmt, lake in lakes.items():
        run_batch_flow(spark, lake, customers, purchases, source_format=fmt)
    for layer, name in LAKE_TABLES:
        rows = [sorted(map(str, lake.read(spark, layer, name).drop("source_file").collect())) for lake in lakes.values()]
        assert rows[0] == rows[1], (layer, name)
    assert lakes["csv"].read(spark, "silver", "sales").count() == 2
