"""Orders joined to customer versions in keyed state, in the order of record time.

Files and partitions deliver records in any order, so an order waits in state until the
watermark has passed its timestamp: then no record of either topic can change its tier any
more. The watermark is Spark's own, the lesser one of both topics, and event-time timers
release the orders.

State keys are buckets of many customers, so that one call joins many orders at once and its
fixed cost does not grow with the number of customers. Rows are stored as packed blocks. The
orders of a hot customer, one with a large share of all orders, are dealt over many buckets,
and its few versions are copied to each. Versions that a later one has replaced for good are
dropped. Landing copies are told by the offsets that a bucket has seen, noted in ranges, so that
no state is kept row by row.

A drain reads everything there is before it releases anything. It then adds one closing
mark, a row of a small source of its own, which moves the watermark past the last record.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery
from pyspark.sql.streaming.readwriter import DataStreamWriter
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues

from contractflow.operators.contracts import order_struct
from contractflow.products import ORDER_STRUCT
from contractflow.session import path_exists

# Python workers need not have this package installed: ship the functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Sides of the joined rows. Bad records take part only in a run that stops at the first one.
CUSTOMER, ORDER, BAD_CUSTOMER, BAD_ORDER = range(4)
#: State keys. Fixed for the life of a checkpoint.
BUCKETS = 256
#: Parts of a hot customer's orders, each in a bucket of its own choice.
LANES = 64
#: Customers with at least this share of all order records are hot.
HOT_SHARE = 0.01
#: Blocks of customer versions that a bucket gathers before they are merged.
MOST_BLOCKS = 16
#: How far a record may lag behind the newest one of its topic: producers' clocks are off by half a minute.
DELAY = "30 seconds"
#: Within a drain no data moves the watermark: it lags by more than any topic's span.
DRAIN_DELAY_DAYS = 365_000
#: State lies on disk, and a micro-batch stores its changes only.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_HELD = T.StructType(
    [
        T.StructField("side", T.IntegerType()),
        T.StructField("us", T.LongType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("reason", T.StringType()),
        *[T.StructField(f.name, T.LongType() if f.name == "createdAt" else f.dataType) for f in ORDER_STRUCT.fields],
    ]
)
_OUT = T.StructType([*_HELD.fields, T.StructField("customerTier", T.StringType()), T.StructField("waited", T.BooleanType())])
_VERSION = T.StructType([_HELD["customerId"], *_HELD.fields[1:4], T.StructField("tier", T.StringType())])
_BLOCK = "block binary"
#: Offsets of one partition whose records are noted together as seen: as many as two bytes can tell apart.
_RANGE = 1 << 16


def _packed(rows: pd.DataFrame, schema: pa.Schema) -> tuple[bytes]:
    """Rows as one state value."""
    table = pa.Table.from_pandas(rows, schema, preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    return (sink.getvalue().to_pybytes(),)


def _unpacked(block: bytes) -> pa.Table:
    return pa.ipc.open_stream(block).read_all()


class SeenRecords:
    """Which records a bucket has met, to tell landing copies in whichever micro-batch they come.

    A state value notes the records of one range of offsets. Each range is loaded once in a
    call, and stored again only if it got new records, so the cost of a micro-batch follows
    its own records and not all those before it.
    """

    def __init__(self, state: Any) -> None:
        self._state = state
        self._slots: dict[tuple[int, int, int], int] = {}
        self._places: set[int] = set()
        self._changed: set[int] = set()

    def first(self, rows: pd.DataFrame) -> pd.DataFrame:
        """The ``rows`` not met before, each record once."""
        ranges, found = pd.MultiIndex.from_arrays([rows["side"], rows["partition"], rows["offset"] // _RANGE]).factorize()
        slots = np.array([self._slot(tuple(map(int, at))) for at in found], "int64")[ranges]
        places = pd.Series(slots * _RANGE + rows["offset"].to_numpy() % _RANGE)
        fresh = ~places.duplicated().to_numpy() & np.array([place not in self._places for place in places.tolist()], bool)
        self._places.update(places[fresh].tolist())
        self._changed.update(np.unique(slots[fresh]).tolist())
        return rows if fresh.all() else rows[fresh]

    def store(self) -> None:
        if self._changed:
            places = np.sort(np.fromiter(self._places, "int64", len(self._places)))
            bounds = np.searchsorted(places, np.arange(len(self._slots) + 1) * _RANGE)
            for at, slot in self._slots.items():
                if slot in self._changed:
                    own = places[bounds[slot] : bounds[slot + 1]] % _RANGE
                    self._state.updateValue(at, (own.astype("<u2").tobytes(),))

    def _slot(self, at: tuple[int, int, int]) -> int:
        if at not in self._slots:
            slot = self._slots[at] = len(self._slots)
            stored = self._state.getValue(at)
            if stored is not None:
                self._places.update((np.frombuffer(stored[0], "<u2").astype("int64") + slot * _RANGE).tolist())
        return self._slots[at]


class TierLookup(StatefulProcessor):
    """One bucket: its customers' versions, and the orders whose time is not settled yet.

    With ``wait`` an order without an earlier version stays until the customer's first
    version is settled, and takes that one; otherwise it is dropped.
    """

    def __init__(self, wait: bool = False) -> None:
        self._wait = wait

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._held = handle.getListState("held", _BLOCK)
        self._versions = handle.getListState("versions", _BLOCK)
        self._seen = handle.getMapState("seen", "side int, partition int, range bigint", _BLOCK)
        self._held_schema, self._version_schema = to_arrow_schema(_HELD), to_arrow_schema(_VERSION)

    def handleInputRows(self, key: Any, rows: Iterator[pd.DataFrame], timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        return self._settle(rows, timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(self, key: Any, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo) -> Iterator[pd.DataFrame]:
        return self._settle(iter(()), timerValues.getCurrentWatermarkInMs())

    def close(self) -> None:
        pass

    def _settle(self, fresh: Iterator[pd.DataFrame], watermark_ms: int) -> Iterator[pd.DataFrame]:
        """Store new rows, and return the orders that nothing can change any more.

        Orders are taken block by block, so a bucket may hold more of them than fit in memory unpacked.
        """
        settled = watermark_ms * 1000
        timers = sorted(self._handle.listTimers())
        # What is held is looked at when a timer is due, or when a settled version comes that orders may wait for.
        look = bool(timers and timers[0] <= watermark_ms)
        late, rest, ahead = [], [], []
        seen = SeenRecords(self._seen)
        for rows in fresh:
            is_version = rows["side"] == CUSTOMER
            versions, orders = rows.loc[is_version, _VERSION.names], rows.loc[~is_version, _HELD.names]
            if len(versions):
                self._versions.appendList([_packed(versions, self._version_schema)])
                look = look or (self._wait and bool((versions["us"] < settled).any()))
                if self._wait:
                    ahead.extend(versions["us"][versions["us"] >= settled].nsmallest(1))
            if len(orders):
                orders = seen.first(orders)
            late.append(orders[orders["us"] < settled])
            self._keep(orders[orders["us"] >= settled], rest, ahead)
        seen.store()
        late = [rows for rows in late if len(rows)]
        known = self._known(settled) if look or late else None
        stop = None
        for rows in late:
            rows, stop = self._up_to_bad(rows, stop)
            found, waiting = self._matched(rows, known, settled)
            self._keep(waiting, rest, [])
            yield found
        if look:
            for (block,) in self._held.get():
                rows = _unpacked(block).to_pandas()
                due = rows["us"] < settled
                self._keep(rows[~due], rest, ahead)
                if due.any():
                    rows, stop = self._up_to_bad(rows[due], stop)
                    found, waiting = self._matched(rows, known, settled)
                    self._keep(waiting, rest, [])
                    yield found
            if self._wait:
                ahead.extend(known["us"][known["us"] >= settled].nsmallest(1))
            self._held.put(rest) if rest else self._held.clear()
        elif rest:
            self._held.appendList(rest)
        pending = [timer for timer in timers if timer > watermark_ms]
        first = min(ahead, default=None)
        if first is not None and (not pending or first // 1000 + 1 < pending[0]):
            for timer in pending:
                self._handle.deleteTimer(timer)
            self._handle.registerTimer(int(first) // 1000 + 1)

    def _up_to_bad(self, rows: pd.DataFrame, stop: int | None) -> tuple[pd.DataFrame, int | None]:
        """Settled rows up to the earliest bad record met so far, at ``stop``, and its time.

        A run that gets bad records stops at the first of all, so nothing later leaves it.
        """
        bad = rows["us"][rows["side"] > ORDER]
        if len(bad):
            stop = bad.min() if stop is None else min(stop, bad.min())
        return (rows if stop is None else rows[rows["us"] <= stop]), stop

    def _keep(self, rows: pd.DataFrame, blocks: list[tuple], ahead: list[int]) -> None:
        """Add ``rows`` to the ``blocks`` to hold, and the first of their times to ``ahead``."""
        if len(rows):
            blocks.append(_packed(rows, self._held_schema))
            ahead.append(rows["us"].min())

    def _known(self, settled: int) -> pd.DataFrame:
        """The bucket's versions in arrival order, merged in state when they lie in many blocks."""
        blocks = list(self._versions.get())
        tables = [self._version_schema.empty_table(), *(_unpacked(block) for (block,) in blocks)]
        versions = pa.concat_tables(tables).to_pandas().sort_values(["us", "partition", "offset"], ignore_index=True)
        # The lanes of a hot customer may share a bucket.
        versions = versions.drop_duplicates(["partition", "offset"], ignore_index=True)
        if len(blocks) > MOST_BLOCKS:
            # Of a customer's versions before the watermark only the last one can still match.
            versions = versions[~(versions.groupby("customerId")["us"].shift(-1) < settled)].reset_index(drop=True)
            self._versions.put([_packed(versions, self._version_schema)])
        return versions

    def _matched(self, rows: pd.DataFrame, versions: pd.DataFrame, settled: int) -> tuple[pd.DataFrame, pd.DataFrame]:
        """Settled rows with their tiers, and those that go on waiting for a first version."""
        is_order = rows["side"] == ORDER
        bad = rows[~is_order].assign(customerTier=None, waited=False)
        orders = rows[is_order].sort_values("us")
        tiers = versions.rename(columns={"tier": "customerTier"})[["customerId", "us", "customerTier"]].assign(known=True)
        orders = pd.merge_asof(orders, tiers, on="us", by="customerId")
        known = orders["known"].notna()
        parts = [bad, orders[known].assign(waited=False)]
        waiting = orders[:0]
        if self._wait:
            first = tiers.drop_duplicates("customerId").rename(columns={"us": "first_us"}).drop(columns="known")
            early = orders[~known].drop(columns=["customerTier", "known"]).merge(first, "left", "customerId")
            released = early["first_us"] < settled
            parts.append(early[released].assign(waited=True))
            waiting = early[~released]
        parts = [part[_OUT.names] for part in parts]
        return pd.concat([part for part in parts if len(part)] or parts[:1], ignore_index=True), waiting[_HELD.names]


def hot_customers(records: DataFrame, folder: str) -> list[str]:
    """Ids that key at least ``HOT_SHARE`` of the order records, as found when ``folder`` was first written.

    Later runs must deal orders alike, so the ids are stored with the checkpoint. At most
    ``1 / HOT_SHARE`` ids can be hot.
    """
    spark = records.sparkSession
    if not path_exists(spark, f"{folder}/_SUCCESS"):
        most = int(1 / HOT_SHARE)
        top = records.selectExpr(f"approx_top_k(CAST(key AS STRING), {most}, {100 * most}) AS top", "count(key) AS n")
        hot = top.select(F.inline("top"), "n").where(F.col("count") >= F.col("n") * HOT_SHARE)
        hot.select(F.col("item").alias("customerId")).coalesce(1).write.mode("overwrite").parquet(folder)
    return sorted(row[0] for row in spark.read.schema("customerId string").parquet(folder).collect() if row[0] is not None)


def with_tiers(
    orders: DataFrame, customers: DataFrame, marks: DataFrame, delay: str, hot: list[str], wait: bool = False, lanes: int = LANES
) -> DataFrame:
    """Orders with ``customerTier`` and ``waited`` from two streams of :func:`stream_rows` and the closing marks.

    Landing copies count once, in whichever micro-batch they come.
    """
    orders, customers = (
        rows.unionByName(marks, allowMissingColumns=True).withWatermark("timestamp", delay) for rows in (orders, customers)
    )
    # A mark has no side. A condition without the timestamp would be applied below the watermark, which marks must reach.
    # Without its watermark column a late row still reaches its lane, and leaves at once.
    rows = (
        orders.unionByName(customers)
        .where("side IS NOT NULL OR timestamp IS NULL")
        .withColumn("us", F.coalesce(F.unix_micros("timestamp"), F.lit(0)))
        .drop("timestamp")
    )
    side, is_hot = F.col("side"), F.coalesce(F.col("customerId").isin(hot), F.lit(False))
    own = F.when(is_hot, F.pmod(F.xxhash64("partition", "offset"), F.lit(lanes))).otherwise(0).cast("int")
    every = F.sequence(F.lit(0), F.when(is_hot, lanes - 1).otherwise(0))
    dealt = rows.withColumn("lane", F.explode(F.when(side == CUSTOMER, every).otherwise(F.array(own))))
    # Bad records have no customer.
    place = F.when(side > ORDER, F.xxhash64("partition", "offset")).otherwise(F.xxhash64("customerId", "lane"))
    keyed = dealt.withColumn("bucket", F.pmod(place, F.lit(BUCKETS)).cast("int")).drop("lane").groupBy("bucket")
    found = keyed.transformWithStateInPandas(TierLookup(wait), _OUT, "Append", "EventTime")
    return found.withColumn("createdAt", F.timestamp_micros("createdAt")).select(
        "side", "us", "partition", "offset", "reason", order_struct().alias("order"), "customerTier", "waited"
    )


def stream_rows(rows: DataFrame, side: int) -> DataFrame:
    """Decoded records in the layout of the joined stream, on ``side`` or, with a ``reason``, its bad counterpart."""
    absent = {"amount": F.lit(0.0)}
    fields = [
        (F.col(f.name) if f.name in rows.columns else absent.get(f.name, F.lit(None).cast("string"))).alias(f.name)
        for f in ORDER_STRUCT.fields
        if f.name != "createdAt"
    ]
    tier = F.col("tier") if "tier" in rows.columns else F.lit(None).cast("string")
    return rows.select(
        "timestamp",
        F.when(F.col("reason").isNull(), side).otherwise(side + BAD_CUSTOMER).alias("side"),
        "partition",
        "offset",
        *fields,
        F.coalesce(F.unix_micros("createdAt"), F.lit(0)).alias("createdAt"),
        tier.alias("tier"),
        "reason",
    )


class KeyedRun:
    """A running join. If it drains its input, waiting for it also releases all orders held."""

    def __init__(self, start: Callable[[], StreamingQuery], close: Callable[[], None] | None) -> None:
        self._start, self._close = start, close
        self.query = start()

    @property
    def recentProgress(self) -> list:
        return self.query.recentProgress

    def awaitTermination(self) -> None:
        self.query.awaitTermination()
        if self._close:
            self._close()
            self.query = self._start()
            self.query.awaitTermination()

    def stop(self) -> None:
        self.query.stop()


def start_keyed(
    orders: DataFrame,
    customers: DataFrame,
    landed: Callable[[], list[DataFrame]],
    checkpoint: str,
    write: Callable[[DataFrame], DataStreamWriter],
    *,
    available_now: bool,
    interval: str,
    delay: str = DELAY,
    wait: bool = False,
) -> KeyedRun:
    """Join two streams of :func:`stream_rows` and write the result.

    ``landed`` gives the same topics, orders first, as tables. The first run takes the hot
    customers from them, and a drain the latest timestamp; records that land after that
    wait for the next run.
    """
    spark = orders.sparkSession
    for setting in _STATE_SETTINGS.items():
        spark.conf.set(*setting)
    folder = f"{checkpoint}-closing-marks"
    spark.range(0).select(F.timestamp_seconds("id").alias("timestamp")).write.mode("append").parquet(folder)
    marks = spark.readStream.schema("timestamp timestamp").parquet(folder)
    hot = hot_customers(landed()[0], f"{checkpoint}-hot-customers")
    ends = [t.agg(F.max(F.unix_micros("timestamp"))).first()[0] for t in landed()] if available_now else []
    last = max((end for end in ends if end is not None), default=None)

    def start() -> StreamingQuery:
        joined = with_tiers(orders, customers, marks, f"{DRAIN_DELAY_DAYS} days" if available_now else delay, hot, wait)
        writer = write(joined).option("checkpointLocation", checkpoint)
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()

    def close() -> None:
        mark = F.timestamp_micros(F.lit(last + DRAIN_DELAY_DAYS * 86_400_000_000 + 1000))
        spark.range(1).select(mark.alias("timestamp")).write.mode("append").parquet(folder)

    return KeyedRun(start, close if last is not None else None)
