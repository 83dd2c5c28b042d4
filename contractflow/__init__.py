"""contractflow: data-product contracts, enrichment and governance on Spark.

The package decodes broker records (JSON payloads) strictly against declared
product contracts, quarantines what fails, joins each order to the customer
version that was current when the order arrived, publishes the results and
reports on schema conformance and service levels.  Everything is expressed as
DataFrame operations so the same code runs in batch and in Structured
Streaming.

Layout:

* ``functions``  column expressions: strict JSON, ISO-8601 instants, rules.
* ``sources``    the broker-record tables and the product registry.
* ``operators``  ``DataFrame -> DataFrame`` building blocks.
* ``plans``      named jobs over a folder of tables, ``(spark, tables_dir)``.
* ``streaming``  the live forms of the jobs, with checkpoints and state.
"""

from contractflow.session import configure_session, scratch_dir

__all__ = ["configure_session", "scratch_dir"]
