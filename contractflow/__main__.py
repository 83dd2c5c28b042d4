"""Command-line entry for the enrichment job, for ``spark-submit``.

    spark-submit --py-files contractflow.zip -m contractflow \\
        --mode batch --orders s3://landing/order_topic --customers s3://landing/customer_topic \\
        --out s3://products/orders-enriched

``--mode stream`` starts the streaming job (5 s trigger and checkpoint) and
runs until stopped; ``--available-now`` drains what is there and exits.
``--mode kafka`` is the streaming job over the brokers in BOOTSTRAP_SERVERS.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from contractflow.plans.enrichment import PROFILES, run_enrichment
from contractflow.streaming.broker import start_broker_enrichment


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="contractflow", description="Decode, check and enrich orders with customer tiers.")
    p.add_argument("--mode", choices=("batch", "stream", "kafka"), default="batch")
    p.add_argument("--profile", choices=PROFILES, default="job")
    p.add_argument("--orders", help="landed orders.input records (Parquet folder or file)")
    p.add_argument("--customers", help="landed customers.input records (Parquet folder or file)")
    p.add_argument("--out", required=True, help="output folder (shared storage)")
    p.add_argument("--customer-rules", action="store_true", help="quarantine customers that break the job's own rules")
    p.add_argument("--fail-fast", action="store_true", help="stop at a bad record")
    p.add_argument("--available-now", action="store_true", help="stream mode: drain available input, then stop")
    p.add_argument("--max-files-per-trigger", type=int, default=None)
    args = p.parse_args(argv)
    if args.mode != "kafka" and not (args.orders and args.customers):
        p.error("--orders and --customers are required unless --mode is kafka")

    spark = SparkSession.builder.appName("contractflow-enrichment").getOrCreate()
    checks = {"profile": args.profile, "customer_rules": args.customer_rules, "fail_fast": args.fail_fast}
    if args.mode == "batch":
        run = run_enrichment(spark, args.orders, args.customers, args.out, **checks)
        print(f"enriched: {run.enriched_path}")
        print(f"quarantined orders: {run.orders.quarantine_path}")
        print(f"quarantined customers: {run.customers.quarantine_path}")
        return
    if args.mode == "kafka":
        start_broker_enrichment(spark, args.out, available_now=args.available_now, **checks).await_termination()
        return
    stream = run_enrichment(
        spark,
        args.orders,
        args.customers,
        args.out,
        mode="stream",
        available_now=args.available_now,
        max_files_per_trigger=args.max_files_per_trigger,
        **checks,
    )
    stream.await_termination()


if __name__ == "__main__":
    main()
