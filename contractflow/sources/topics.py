"""Broker records: batch tables, file-backed streams and Kafka.

Every source yields the broker record layout (Spark's Kafka source columns):
``key, value, topic, partition, offset, timestamp, timestampType``.  A landing
may hold the same record more than once; rows sharing
``(topic, partition, offset)`` are copies of one record.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contractflow.session import is_folder

BROKER_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
BROKER_COLUMNS = tuple(f.name for f in BROKER_SCHEMA.fields)
RECORD_ID = ("topic", "partition", "offset")


def table_path(tables_dir: str, name: str) -> str:
    """The Parquet table ``name`` inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """A landed topic table (Parquet, broker layout) as a batch DataFrame, spread over the cores."""
    return spread(spark.read.schema(BROKER_SCHEMA).parquet(path))


def spread(df: DataFrame) -> DataFrame:
    """Give a batch scan at least one partition per core.

    Payload decoding is CPU-bound.  A large landing has many file splits and
    is left alone; a small one (few files or row groups) would leave cores
    idle, so it is redistributed before decoding.  Hashing on the record
    coordinates puts landing copies together, so the later deduplication
    reuses this partitioning instead of shuffling again.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, "partition", "offset")
    return df


def read_parquet_stream(spark: SparkSession, path: str, schema=None, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder (or one file) of Parquet as a file stream; each new file is new input.

    A single file is read through its parent folder with a glob filter.
    """
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and not is_folder(spark, path):
        parent, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def read_topic_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Landed broker records as a file stream, standing in for the broker.

    Each new Parquet file in the folder is a new batch of records.  A file
    gives as many tasks as it has row groups, so each batch is spread over
    the cores by record coordinates before decoding (a Kafka source splits
    by ``minPartitions`` instead).
    """
    stream = read_parquet_stream(spark, path, BROKER_SCHEMA, max_files_per_trigger)
    return stream.repartition(spark.sparkContext.defaultParallelism, "partition", "offset")


def read_kafka_stream(
    spark: SparkSession,
    topics: list[str],
    bootstrap_servers: str | None = None,
    group_id_prefix: str | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Topics from a Kafka cluster, earliest offsets first, in the broker layout.

    Needs the ``spark-sql-kafka`` package on the classpath.  Brokers default
    to ``BOOTSTRAP_SERVERS`` or ``localhost:9092``.
    """
    servers = bootstrap_servers or os.environ.get("BOOTSTRAP_SERVERS", "localhost:9092")
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", "earliest")
    )
    if group_id_prefix:
        reader = reader.option("groupIdPrefix", group_id_prefix)
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(*BROKER_COLUMNS)


def write_kafka(df: DataFrame, bootstrap_servers: str | None = None):
    """A batch writer of ``topic, key, value`` rows to Kafka (needs the package)."""
    servers = bootstrap_servers or os.environ.get("BOOTSTRAP_SERVERS", "localhost:9092")
    return df.select("topic", "key", "value").write.format("kafka").option(
        "kafka.bootstrap.servers", servers
    )


def union_topics(*tables: DataFrame) -> DataFrame:
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t)
    return out


def distinct_records(df: DataFrame, id_columns=RECORD_ID) -> DataFrame:
    """One row per record: landing copies share their coordinates and are identical."""
    return df.dropDuplicates(list(id_columns))


def records_with_copies(df: DataFrame) -> DataFrame:
    """One row per ``(topic, partition, offset)`` with the number of landed copies."""
    return df.groupBy(*RECORD_ID).agg(
        F.any_value("key").alias("key"),
        F.any_value("value").alias("value"),
        F.any_value("timestamp").alias("timestamp"),
        F.any_value("timestampType").alias("timestampType"),
        F.count(F.lit(1)).alias("copies"),
    )
