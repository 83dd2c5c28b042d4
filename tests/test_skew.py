"""Lookup joins with hot keys: same rows as a plain join, and no task with a hot key's whole share."""

from pyspark.sql import functions as F

from contractflow.operators import skew


def _frames(spark):
    half = F.when(F.col("id") % 2 == 0, F.lit("busy")).when(F.col("id") % 101 == 1, F.lit(None)).otherwise(F.concat(F.lit("c-"), F.col("id") % 700))
    rows = spark.range(0, 40_000, 1, 4).select(half.alias("customer"), "id")
    lookup = spark.createDataFrame([("busy", "GOLD"), (None, "NONE"), *[(f"c-{i}", "BRONZE") for i in range(0, 600)]], "customer string, tier string")
    return rows, lookup


def test_hot_keys_are_found_and_bounded(spark):
    rows, _ = _frames(spark)
    assert skew.hot_keys(rows, "customer") == ["busy"]
    assert len(skew.hot_keys(rows, "customer", share=0.001)) <= 1000
    assert skew.hot_keys(rows.limit(0), "customer") == []


def test_result_does_not_depend_on_which_keys_are_hot(spark):
    rows, lookup = _frames(spark)
    for how in ("inner", "left"):
        plain = sorted(map(str, rows.join(lookup, "customer", how).collect()))
        for hot in ([], ["busy"], ["busy", "c-5", "unknown"]):
            assert sorted(map(str, skew.lookup_join(rows, lookup, "customer", ["id"], hot, how).collect())) == plain


def test_no_task_gets_the_whole_hot_key(spark):
    rows, lookup = _frames(spark)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        def largest(hot):
            joined = skew.lookup_join(rows, lookup, "customer", ["id"], hot)
            return joined.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]

        assert largest([]) > 20_000 > 8_000 > largest(["busy"])
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
