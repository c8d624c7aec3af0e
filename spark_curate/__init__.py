"""spark_curate: validated, curated and searchable event-registry tables on Spark.

The package turns raw registry records (CSV exports, topic messages, change
batches) into bronze, silver and gold tables, gates each batch on data-quality
checks, and runs hybrid keyword and vector retrieval over whole tables of
questions.  Every operator is a lazy DataFrame-in, DataFrame-out function; only
the functions in ``sources`` and the jobs in ``plans`` write anything.
"""

from spark_curate.schema import FIELDS, RECORD_SCHEMA

__all__ = ["FIELDS", "RECORD_SCHEMA"]
