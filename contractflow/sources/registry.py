"""The product registry: owner, topics, service levels and declared fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("product", T.StringType()),
        T.StructField("owner", T.StringType()),
        T.StructField("topic_in", T.StringType()),
        T.StructField("topic_out", T.StringType()),
        T.StructField("sla", T.StringType()),
        T.StructField(
            "fields",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("name", T.StringType()),
                        T.StructField("type", T.StringType()),
                        T.StructField("required", T.BooleanType()),
                    ]
                )
            ),
        ),
    ]
)

# Service-level text such as "p99 < 200ms, freshness < 1s".
_SLA_TERM = r"{name}\s*<\s*([0-9]+(?:\.[0-9]+)?)\s*(ms|s)\b"


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REGISTRY_SCHEMA).parquet(path)


def sla_target_ms(sla: Column, name: str) -> Column:
    """The target ``name < N<unit>`` in the SLA text, in milliseconds (null if absent)."""
    pattern = _SLA_TERM.format(name=name)
    number = F.regexp_extract(sla, pattern, 1)
    unit = F.regexp_extract(sla, pattern, 2)
    value = F.when(number != "", number.cast("double"))
    return F.when(unit == "s", value * 1000.0).otherwise(value)


def with_sla_targets(registry: DataFrame) -> DataFrame:
    return registry.withColumn("p99_target_ms", sla_target_ms(F.col("sla"), "p99")).withColumn(
        "freshness_target_ms", sla_target_ms(F.col("sla"), "freshness")
    )


def tag_products(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Left-join records to the registry on the exact topic name.

    The registry is a small dimension; AQE broadcasts it after measuring it,
    and falls back to a shuffle join if it ever grows past the threshold.
    """
    reg = registry.select(
        F.col("topic_in").alias("_topic_in"), "product", "owner", "topic_out", "fields", "sla"
    )
    return records.join(reg, records["topic"] == reg["_topic_in"], "left").drop("_topic_in")
