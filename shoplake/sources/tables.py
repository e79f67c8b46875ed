"""The three raw inputs of the shop, as one Parquet table each in a folder.

``raw_customers`` and ``raw_purchases`` are the customer and purchase exports
with every column as text; ``event_messages`` holds the records of the shop
activity topic (partition, offset, broker time, topic, key and JSON payload).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_CUSTOMERS = "raw_customers"
RAW_PURCHASES = "raw_purchases"
EVENT_MESSAGES = "event_messages"

# Columns of the customer and purchase exports, all text.
CUSTOMER_EXPORT_COLUMNS = ["customer_id", "name", "email", "signup_date", "country"]
PURCHASE_EXPORT_COLUMNS = ["purchase_id", "customer_id", "purchase_date", "amount", "product"]

EVENT_MESSAGE_SCHEMA = (
    "msg_partition int, msg_offset bigint, broker_time timestamp, topic string, msg_key binary, payload binary"
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_raw_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RAW_CUSTOMERS)


def read_raw_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RAW_PURCHASES)


def read_event_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, EVENT_MESSAGES)
