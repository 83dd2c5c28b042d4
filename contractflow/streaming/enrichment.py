"""The streaming enrichment job.

Both topics are read as streams and decoded in the JVM exactly as in the bounded job.
Good orders wait in keyed state until their time is settled and take the tier that their
customer had then (see ``keyed``). Enriched rows are written as JSON lines; bad records go
to a quarantine sink from a second query over the same sources, or stop the run.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.readwriter import DataStreamWriter

from contractflow.functions.instants import parse_instant
from contractflow.operators import contracts as C
from contractflow.plans.publishing import enriched_json
from contractflow.products import CUSTOMER_TOPIC, ORDER_COLUMNS, ORDER_STRUCT, ORDER_TOPIC, InvalidRecord
from contractflow.session import configure_session, path_exists
from contractflow.sources.topics import BROKER_SCHEMA, read_topic_stream, write_kafka
from contractflow.streaming import keyed as K

CHECKPOINT_INTERVAL = "5 seconds"
RECORD_FACTS = ("partition", "offset", "timestamp")


def checked_streams(
    orders: DataFrame, customers: DataFrame, profile: str = "job", customer_rules: bool = False, fail_fast: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Good orders and storable customer versions, for ``keyed``; with ``fail_fast`` the bad records too."""
    checked = judged(orders, customers, profile, customer_rules, RECORD_FACTS)
    if not fail_fast:
        checked = tuple(rows.where(F.col("reason").isNull()) for rows in checked)
    return K.stream_rows(checked[0], K.ORDER), K.stream_rows(checked[1], K.CUSTOMER)


def judged(
    orders: DataFrame, customers: DataFrame, profile: str, customer_rules: bool, keep: tuple[str, ...]
) -> tuple[DataFrame, DataFrame]:
    """Decoded records of both topics with ``stage`` and ``reason`` of their rejection, null if good.

    ``reason`` is the code or first failing rule (job profile), or the comma-joined codes
    (boundary profile). The job profile checks customers by its own rules only if asked to.
    """
    if profile != "job":
        contract = F.when(F.size("errors") > 0, F.concat_ws(",", "errors")).alias("reason")
        o, c = C.check_orders(orders, keep), C.check_customers(customers, keep)
        return tuple(rows.select("*", F.lit("contract").alias("stage"), contract) for rows in (o, c))
    o = C.with_order_rule(C.decode_orders(orders, keep))
    c = C.decode_customers(customers, keep)
    c = C.with_customer_rule(c) if customer_rules else c.withColumn("rule", F.lit(None).cast("string"))
    stage = F.when(F.col("code").isNotNull(), "decode").otherwise("rule").alias("stage")
    reason = F.coalesce("code", F.when(F.col("code").isNull(), F.col("rule"))).alias("reason")
    return tuple(rows.select("*", stage, reason) for rows in (o, c))


def quarantine_stream(
    orders: DataFrame, customers: DataFrame, profile: str = "job", customer_rules: bool = False
) -> DataFrame:
    """Bad order and customer records with payload, stage and reason; ``errors`` lists every code.

    Landing copies are dropped by streaming deduplication, whose state holds only the
    coordinates of bad records.
    """
    keep = ("partition", "offset", "value")
    columns = (*keep, "stage", "reason", F.split("reason", ",").alias("errors"))
    o, c = (
        rows.where(F.col("reason").isNotNull()).select(F.lit(product).alias("product"), *columns)
        for product, rows in zip(("orders", "customers"), judged(orders, customers, profile, customer_rules, keep), strict=True)
    )
    return o.unionByName(c).dropDuplicates(["product", "partition", "offset"])


#: Where a run with ``fail_fast`` stopped, in the folder ``stop`` of its output.
STOP_SCHEMA = "topic string, partition int, offset long, reason string"


@dataclass
class EnrichmentStream:
    enriched: K.KeyedRun
    quarantine: StreamingQuery | None
    enriched_path: str
    quarantine_path: str

    def await_termination(self) -> None:
        self.enriched.awaitTermination()
        if self.quarantine:
            self.quarantine.awaitTermination()

    def stop(self) -> None:
        self.enriched.stop()
        if self.quarantine:
            self.quarantine.stop()


def _line(coordinates: bool = False) -> Column:
    """An enriched row as JSON text, with the time of its micro-batch and perhaps the order record's place."""
    line = enriched_json(F.col("order"), F.col("customerTier"), F.current_timestamp())
    if coordinates:
        place = F.format_string('{"partition":%d,"offset":%d,', F.col("partition"), F.col("offset"))
        line = F.concat(place, F.substring(line, 2, 2**31 - 1))
    return line.alias("value")


def _stop_at_first_bad(output_dir: str) -> Callable[[DataFrame, int], None]:
    """A sink that writes the orders before the first bad record, records the stop and fails.

    Micro-batches release records in arrival order. The first batch with a bad record
    therefore holds the first of all, and a restart meets it again in the same batch.
    """

    def write(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        folder = f"{output_dir}/released/batch={number}"
        batch.write.mode("overwrite").parquet(folder)
        rows = spark.read.schema(batch.schema).parquet(folder)
        arrival = F.struct("us", F.col("side") % 2, "partition", "offset")
        bad = F.when(F.col("reason").isNotNull(), F.struct(arrival.alias("at"), "side", "reason"))
        first = rows.agg(F.min(bad).alias("bad")).first()["bad"]
        good = rows.where("reason IS NULL")
        if first is not None:
            good = good.where(arrival < F.struct(*[F.lit(first["at"][k]).cast(t) for k, t in enumerate(("long", "int", "int", "long"))]))
        good.select(_line()).write.mode("overwrite").text(f"{output_dir}/enriched/batch={number}")
        if first is not None:
            customer = first["side"] == K.BAD_CUSTOMER
            stop = (CUSTOMER_TOPIC if customer else ORDER_TOPIC, first["at"]["partition"], first["at"]["offset"], first["reason"])
            spark.createDataFrame([stop], STOP_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{output_dir}/stop")
            raise InvalidRecord(f"{'Invalid customer payload' if customer else 'Invalid order'}: {first['reason']}")

    return write


def start_enrichment(
    spark: SparkSession,
    orders_source: str | None,
    customers_source: str | None,
    output_dir: str,
    *,
    profile: str = "job",
    customer_rules: bool = False,
    fail_fast: bool = False,
    checkpoint_dir: str | None = None,
    available_now: bool = False,
    interval: str = CHECKPOINT_INTERVAL,
    max_files_per_trigger: int | None = None,
    kafka_bootstrap: str | None = None,
    output_topic: str = "orders.enriched",
    delay: str = K.DELAY,
    coordinates: bool = False,
) -> EnrichmentStream:
    """Start the enrichment and quarantine queries; returns their handles.

    Sources are folders (or files) of landed broker records. With ``kafka_bootstrap``
    the enriched lines are published to ``output_topic`` keyed by orderId (at-least-once,
    as Kafka sinks are) instead of written to files exactly once. Waiting orders, source
    positions and sink commits live under ``checkpoint_dir`` (default
    ``<output_dir>/_checkpoints``) and are written every ``interval``.

    ``coordinates`` adds each order record's partition and offset to its line.

    ``customer_rules`` adds the job's own customer rules to its profile. With ``fail_fast``
    the run fails with :class:`InvalidRecord` at the first bad record in arrival order:
    every earlier order is written, nothing later, and a restart stops there again.

    The cut into micro-batches does not change a drained result (``available_now``; call
    ``await_termination`` to release the last orders). In a live run an order waits until
    both topics have passed its timestamp by ``delay``; what arrives later than that takes
    the versions known by then.
    """
    configure_session(spark)
    ckpt = checkpoint_dir or f"{output_dir}/_checkpoints"
    enriched_path, quarantine_path = f"{output_dir}/enriched", f"{output_dir}/quarantine"

    def sources() -> tuple[DataFrame, DataFrame]:
        return tuple(read_topic_stream(spark, s, max_files_per_trigger) for s in (orders_source, customers_source))

    def write(joined: DataFrame) -> DataStreamWriter:
        if fail_fast:
            return joined.writeStream.foreachBatch(_stop_at_first_bad(output_dir))
        if kafka_bootstrap:
            publish = F.lit(output_topic).alias("topic"), F.col("order.orderId").alias("key")
            return joined.writeStream.foreachBatch(
                lambda batch, _: write_kafka(batch.select(*publish, _line(coordinates)), kafka_bootstrap).save()
            )
        return joined.select(_line(coordinates)).writeStream.format("text").option("path", enriched_path)

    enriched = K.start_keyed(
        *checked_streams(*sources(), profile, customer_rules, fail_fast),
        lambda: [spark.read.schema(BROKER_SCHEMA).parquet(s) for s in (orders_source, customers_source)],
        f"{ckpt}/enriched",
        write,
        available_now=available_now,
        interval=interval,
        delay=delay,
    )
    if fail_fast:
        return EnrichmentStream(enriched, None, enriched_path, quarantine_path)
    writer = (
        quarantine_stream(*sources(), profile, customer_rules)
        .writeStream.format("parquet")
        .option("path", quarantine_path)
        .option("checkpointLocation", f"{ckpt}/quarantine")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return EnrichmentStream(enriched, writer.start(), enriched_path, quarantine_path)


_PLACE = [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())]
_LINE_SCHEMA = T.StructType(
    [
        *_PLACE,
        T.StructField(
            "order",
            T.StructType(
                [T.StructField(f.name, T.StringType() if f.name == "createdAt" else f.dataType) for f in ORDER_STRUCT.fields]
            ),
        ),
        T.StructField("customerTier", T.StringType()),
        T.StructField("enrichedAt", T.StringType()),
    ]
)


def read_enriched_lines(spark: SparkSession, path: str, coordinates: bool = False) -> DataFrame:
    """Enriched JSON lines parsed back into ``order``, ``customerTier``, ``enrichedAt``, perhaps after the record's place."""
    lines = spark.read.text(path) if path_exists(spark, path) else spark.createDataFrame([], "value string")
    parsed = lines.select(F.from_json("value", _LINE_SCHEMA).alias("j"))
    o = F.col("j.order")
    order = F.struct(
        *[
            (parse_instant(o[c]) if c == "createdAt" else o[c]).alias(c)
            for c in ORDER_COLUMNS
        ]
    )
    place = [F.col(f"j.{f.name}").alias(f.name) for f in _PLACE] if coordinates else []
    return parsed.select(
        *place, order.alias("order"), F.col("j.customerTier").alias("customerTier"), parse_instant(F.col("j.enrichedAt")).alias("enrichedAt")
    )
