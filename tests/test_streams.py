"""Each streaming job, drained, equals its batch counterpart on the same tables."""
from contractflow.sources.topics import read_parquet_stream
from conftest import tables

FOLDER = tables("0.01")


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_stream_quarantine_matches_batch_quarantine(spark, tmp_path):
    from contractflow.plans import decoding
    from contractflow.streaming.enrichment import start_enrichment

    run = start_enrichment(spark, f"{FOLDER}/order_topic.parquet", f"{FOLDER}/customer_topic.parquet", str(tmp_path), available_now=True)
    run.await_termination()
    q = spark.read.parquet(run.quarantine_path)
    assert q.count() == q.dropDuplicates(["product", "partition", "offset"]).count()
    orders = q.filter("product = 'orders'").select("partition", "offset", "value", "stage", "reason")
    assert _rows(orders, orders.columns) == _rows(decoding.quarantine_orders(spark, FOLDER), orders.columns)
    customers = q.filter("product = 'customers'").select("partition", "offset", "value", "reason")
    assert _rows(customers, customers.columns) == _rows(decoding.quarantine_customers(spark, FOLDER), customers.columns)


def test_stream_reads_a_folder_by_path_and_by_uri(spark, tmp_path):
    folder = tmp_path / "order_topic.parquet"
    spark.read.parquet(f"{FOLDER}/order_topic.parquet").limit(50).write.parquet(str(folder))
    for number, path in enumerate((str(folder), folder.as_uri())):
        query = read_parquet_stream(spark, path).writeStream.format("memory").queryName(f"read_{number}").start()
        query.processAllAvailable()
        query.stop()
        assert spark.table(f"read_{number}").count() == 50
