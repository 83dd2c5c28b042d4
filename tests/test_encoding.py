"""Round trips: canonical instants, enriched JSON lines and published records."""

import json

from pyspark.sql import functions as F

from contractflow.functions.instants import canonical_instant, parse_instant
from contractflow.plans import decoding
from conftest import tables

FOLDER = tables("0.01")


def test_canonical_instants_read_back_and_are_fixed_points(spark):
    df = decoding.canonical_instants(spark, FOLDER).filter(F.col("instant").isNotNull())
    back = df.select("instant", "canonical", parse_instant(F.col("canonical")).alias("again"))
    twice = back.select("*", canonical_instant(F.col("again")).alias("canonical2"))
    assert twice.filter(F.col("again") != F.col("instant")).count() == 0
    assert twice.filter(F.col("canonical2") != F.col("canonical")).count() == 0
    assert df.filter(~F.col("canonical").rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{3}|\.\d{6})?Z$")).count() == 0


def test_canonical_fraction_digits(spark):
    values = ["2024-01-01T00:00:00Z", "2024-01-01T00:00:00.120Z", "2024-01-01T00:00:00.000001Z",
              "2024-01-01T02:00:00.5+02:00", "2024-01-01T00:00:00.123456789Z"]
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    got = [r.c for r in df.select(canonical_instant(parse_instant(F.col("raw"))).alias("c")).collect()]
    assert got == ["2024-01-01T00:00:00Z", "2024-01-01T00:00:00.120Z", "2024-01-01T00:00:00.000001Z",
                   "2024-01-01T00:00:00.500Z", "2024-01-01T00:00:00.123456Z"]
