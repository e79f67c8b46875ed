"""The operators applied to whole tables, as queries of (session, tables folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import contamination, mixing, near_duplicates, neighbours, personal_data, quality, repeated_bytes, repeated_lines, toxicity
from shoplake.llm.url_filter import ALLOW, BLOCK, Rule, judge_urls
from shoplake.sources.tables import read_table

#: Most labelled documents that the toxicity tagger and the quality model learn from.
#: Their ids are broadcast: at most 20,000 rows of two numbers.
TRAINING_DOCUMENTS = 6_000
TARGET_DOCUMENTS = 20_000

#: Which sites to crawl, as far as it is settled.
URL_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that a mix of all documents takes from each, with its source's size and target."""
    plan = mixing.mix_plan(read_table(spark, tables_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def line_deduplication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's lines, the number dropped as repeated elsewhere, and a digest of the text left."""
    kept = repeated_lines.drop_repeated_lines(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document lies inside passages of benchmark items."""
    found = contamination.find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity score and offending words, learned from two thirds of
    the labelled documents; the others (``held_out``) are left to measure it by."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    documents = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where("toxic is not null").where(~held_out)
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS).select("doc_id", "toxic")
    score = toxicity.toxicity_scorer(documents.join(F.broadcast(chosen), "doc_id"), TRAINING_DOCUMENTS)
    scored = documents.select("doc_id", held_out.alias("held_out"), score("text").alias("found"))
    return scored.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.7).cast("int").alias("predicted"), "found.spans")


def good_texts(spark: SparkSession, tables_dir: str, documents: DataFrame) -> DataFrame:
    """Texts of ``documents`` that are labelled as good, at most ``TARGET_DOCUMENTS``."""
    good = read_table(spark, tables_dir, "labels").where("quality = 1 and doc_id is not null")
    chosen = good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TARGET_DOCUMENTS).select("doc_id")
    return documents.join(F.broadcast(chosen), "doc_id", "left_semi").select("text")


def quality_resample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents kept when the corpus is resampled towards the texts labelled as good."""
    documents = read_table(spark, tables_dir, "documents")
    return quality.resample(documents, good_texts(spark, tables_dir, documents)).select("doc_id", "log_ratio")


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of nearly equal texts that each document belongs to."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings to every fiftieth one."""
    return neighbours.nearest_neighbours(read_table(spark, tables_dir, "embeddings"), "vec_id % 50 = 0")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: strict matches by kind, a digest of them, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, tables_dir, "documents"))
    counts = [personal_data.count_kind("base", kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    digest = F.sha2(personal_data.as_text(F.col("base")), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, personal_data.as_text(F.concat("base", "added")).alias("spans"))


def byte_deduplication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur elsewhere."""
    kept = repeated_bytes.remove_repeated_bytes(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, by a rule or by the trees."""
    return judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)
