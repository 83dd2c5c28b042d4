"""The folder of landed tables a job reads, and shared staging steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contractflow.operators import contracts as C
from contractflow.session import configure_session
from contractflow.sources.registry import read_registry
from contractflow.sources.topics import (
    distinct_records,
    read_topic,
    table_path,
    union_topics,
)

RECORD = ("partition", "offset")


class Tables:
    """Typed readers for the tables in one folder (``<name>.parquet`` each)."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = configure_session(spark)
        self.root = tables_dir

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def order_topic(self) -> DataFrame:
        return read_topic(self.spark, self.path("order_topic"))

    def customer_topic(self) -> DataFrame:
        return read_topic(self.spark, self.path("customer_topic"))

    def other_topics(self) -> DataFrame:
        return read_topic(self.spark, self.path("other_topics"))

    def all_topics(self) -> DataFrame:
        return union_topics(self.order_topic(), self.customer_topic(), self.other_topics())

    def registry(self) -> DataFrame:
        return read_registry(self.spark, self.path("product_registry"))

    def consumer_log(self) -> DataFrame:
        return self.spark.read.parquet(self.path("consumer_log"))


def decoded_orders(t: Tables, keep=("partition", "offset", "timestamp")) -> DataFrame:
    """Every distinct order record with its decode code (job profile)."""
    return distinct_records(C.decode_orders(t.order_topic(), keep), RECORD)


def decoded_customer_versions(t: Tables, keep=("partition", "offset", "timestamp")) -> DataFrame:
    """Every distinct customer record with its decode code."""
    return distinct_records(C.decode_customers(t.customer_topic(), keep), RECORD)


def accepted_orders(t: Tables) -> DataFrame:
    """Distinct order records passing decoding and the job's order rules."""
    return C.with_order_rule(decoded_orders(t)).filter(
        F.col("code").isNull() & F.col("rule").isNull()
    ).drop("code", "rule")


def accepted_customers(t: Tables) -> DataFrame:
    """Distinct customer records that decode (the job applies no customer rules)."""
    return decoded_customer_versions(t).filter(F.col("code").isNull()).drop("code")


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a narrow intermediate that feeds several stages.

    A reliable checkpoint under ``spark.checkpoint.dir``: the expensive JSON
    parse runs once, and a lost executor re-reads the written files instead
    of re-decoding the topic.
    """
    return df.checkpoint(eager=True)
