"""The quality gate: profile the raw batch, drop exact copies, check, route and audit.

The gate batch is staged once in the run folder, so the rows that are checked are
exactly the rows that are routed, and the checks do not recompute the
deduplication.  Only the ten-row report reaches the driver, to pick the route.
"""

from __future__ import annotations

import datetime as _dt
import logging
import uuid
from typing import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spark_curate.operators import dedup, profile, quality
from spark_curate.schema import FIELDS
from spark_curate.session import Tables, Workspace
from spark_curate.sources import csv as csv_io
from spark_curate.sources import tables as layer

log = logging.getLogger(__name__)

AUDIT_SCHEMA = (
    "run_id string, namespace string, job string, producer string, state string, "
    "event_time timestamp, row_count long"
)


class QualityGateFailed(RuntimeError):
    """The batch failed at least one check; it was routed to quarantine."""


def stage_gate_batch(spark: SparkSession, raw: DataFrame, ws: Workspace) -> DataFrame:
    """Drop exact copies and store the batch in the run folder; returns the stored batch."""
    path = ws.staging("gate_batch")
    layer.table_overwrite(dedup.dedup_exact(raw), path)
    return layer.table_scan(spark, path)


def route(batch: DataFrame, passed: bool, ws: Workspace) -> tuple[str, int]:
    """Write the whole batch to production Parquet or, failing, to quarantine CSV; returns (destination, rows)."""
    obs = Observation("routed")
    rows = batch.select(*FIELDS).observe(obs, F.count(F.lit(1)).alias("rows"))
    if passed:
        layer.parquet_sink(rows, ws.production)
        destination = "production"
    else:
        csv_io.csv_sink(rows, ws.quarantine)
        destination = "quarantine"
    return destination, int(obs.get["rows"])


def audit_events(
    spark: SparkSession,
    passed: bool,
    row_count: int,
    ws: Workspace,
    run_id: str | None = None,
    namespace: str = "public-events",
    job: str = "quality_gate",
    producer: str = "spark_curate",
    clock: Callable[[], _dt.datetime] | None = None,
    start_time: _dt.datetime | None = None,
) -> DataFrame:
    """Append START and COMPLETE or FAIL under one run id to the audit table; returns this run's events."""
    clock = clock or (lambda: _dt.datetime.now(_dt.timezone.utc))
    run_id = run_id or str(uuid.uuid4())
    started, ended = (t if t.tzinfo else t.replace(tzinfo=_dt.timezone.utc) for t in (start_time or clock(), clock()))
    rows = _event_pair(passed, row_count, started, ended, run_id, namespace, job, producer)
    layer.append_enforced(spark.createDataFrame(rows, AUDIT_SCHEMA), ws.audit)
    return layer.table_scan(spark, ws.audit).where(F.col("run_id") == run_id)


def _event_pair(passed: bool, row_count: int, started: _dt.datetime, ended: _dt.datetime, run_id: str,
                namespace: str = "public-events", job: str = "quality_gate", producer: str = "spark_curate") -> list[tuple]:
    return [
        (run_id, namespace, job, producer, "START", started, row_count),
        (run_id, namespace, job, producer, "COMPLETE" if passed else "FAIL", max(ended, started), row_count),
    ]


def run_gate(spark: SparkSession, raw: DataFrame, ws: Workspace, **audit_args) -> dict:
    """Profile, deduplicate, check, route and audit one raw batch; returns the outputs by name."""
    started = _dt.datetime.now(_dt.timezone.utc)
    layer.table_overwrite(profile.profile_table(raw), ws.path("gate", "profile"))
    layer.table_overwrite(profile.profile_duplicates(raw), ws.path("gate", "duplicates"))
    batch = stage_gate_batch(spark, raw, ws)
    layer.table_overwrite(quality.quality_report(batch), ws.path("gate", "report"))
    report = layer.table_scan(spark, ws.path("gate", "report"))
    passed = bool(report.where("check_name = 'gate'").first()["passed"])
    destination, rows = route(batch, passed, ws)
    audit = audit_events(spark, passed, rows, ws, start_time=started, **audit_args)
    return {"report": report, "passed": passed, "destination": destination, "rows": rows, "audit": audit,
            "batch": batch}


def failure(rows: int) -> QualityGateFailed:
    return QualityGateFailed(f"quality gate failed; {rows} rows sent to quarantine")


def require_passed(gate: dict) -> dict:
    """The outputs of ``run_gate``, or QualityGateFailed if the batch went to quarantine."""
    if not gate["passed"]:
        raise failure(gate["rows"])
    return gate


def run_daily_gates(spark: SparkSession, records: DataFrame, ws: Workspace) -> DataFrame:
    """Judge the batch of each ``run_date`` of the records, all on the same root.

    A passed day replaces production and a failed one quarantine, so each place holds its latest
    batch, also across runs on one root; audit events add up.  A failed day is logged as an error
    and does not stop later days.  All days are judged in one pass, and only the batches that stay are
    written out.  Returns a row for each day.
    """
    started = _dt.datetime.now(_dt.timezone.utc)
    path = ws.staging("daily_batches")
    layer.table_overwrite(records.groupBy("run_date", *FIELDS).agg(F.count("*").alias("copies")), path)
    batches = layer.table_scan(spark, path)
    sizes = F.struct(F.sum("copies").alias("records"), F.count("*").alias("rows")).alias("size")
    verdicts = quality.quality_report(batches, by=["run_date"]).where("check_name = 'gate'")
    days = verdicts.join(batches.groupBy("run_date").agg(sizes), "run_date").orderBy("run_date").select(
        "run_date", "size.records", "size.rows", F.col("violations").alias("failed_checks"), "passed").collect()
    latest = {day["passed"]: day["run_date"] for day in days}
    for passed, run_date in latest.items():
        route(batches.where(F.col("run_date") == run_date), passed, ws)
    ended = _dt.datetime.now(_dt.timezone.utc)
    events = [event for day in days for event in _event_pair(day["passed"], day["rows"], started, ended, str(uuid.uuid4()))]
    layer.append_enforced(spark.createDataFrame(events, AUDIT_SCHEMA), ws.audit)
    for day in days:
        if not day["passed"]:
            log.error("%s: %s", day["run_date"], failure(day["rows"]))
    runs = spark.createDataFrame(days, "run_date date, records long, rows long, failed_checks long, passed boolean")
    return runs.withColumn("current", F.col("run_date").isin(list(latest.values())))


# Jobs over a folder of registry tables.


def _batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup.dedup_exact(Tables(spark, tables_dir).read("event_rows"))


def check_completeness(spark, tables_dir):
    return quality.single_check(_batch(spark, tables_dir), quality.completeness())


def check_accuracy(spark, tables_dir):
    return quality.single_check(_batch(spark, tables_dir), quality.accuracy())


def check_timeliness(spark, tables_dir):
    return quality.single_check(_batch(spark, tables_dir), quality.timeliness())


def check_validity(spark, tables_dir):
    return quality.single_check(_batch(spark, tables_dir), quality.validity())


def check_consistency(spark, tables_dir):
    return quality.key_checks(_batch(spark, tables_dir)).where("check_name = 'consistency'").select(
        "check_name", "violations", "passed")


def check_uniqueness(spark, tables_dir):
    return quality.key_checks(_batch(spark, tables_dir)).where("check_name = 'uniqueness'").select(
        "check_name", "violations", "passed")


def expect_not_null(spark, tables_dir):
    checks = [quality.expect_not_null(c) for c in ("request_id", "entity", "city")]
    return quality.run_row_checks(_batch(spark, tables_dir), checks).select("check_name", "violations", "passed")


def expect_regex(spark, tables_dir):
    return quality.single_check(_batch(spark, tables_dir), quality.expect_regex())


def quality_report(spark, tables_dir):
    return quality.quality_report(_batch(spark, tables_dir))


def _gate(spark: SparkSession, tables_dir: str) -> dict:
    return run_gate(spark, Tables(spark, tables_dir).read("event_rows"), Workspace(spark))


def quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full gate; returns the report rows (the verdict is the 'gate' row) and logs an error if it failed."""
    gate = _gate(spark, tables_dir)
    if not gate["passed"]:
        log.error(failure(gate["rows"]))
    return gate["report"]


def quality_gate_or_fail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full gate, raising QualityGateFailed after routing and auditing when the batch fails."""
    return require_passed(_gate(spark, tables_dir))["report"]


def quality_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _gate(spark, tables_dir)
    return spark.createDataFrame([(out["destination"], out["rows"])], "destination string, rows long")


def run_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _gate(spark, tables_dir)["audit"]


def parquet_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gate batch written as the production Parquet dataset and read back."""
    ws = Workspace(spark)
    batch = _batch(spark, tables_dir).select(*FIELDS)
    layer.parquet_sink(batch, ws.production)
    return layer.table_scan(spark, ws.production)


def csv_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted registry rows written as CSV with header, read back."""
    from spark_curate.operators import validate

    ws = Workspace(spark)
    accepted = validate.accepted_rows(validate.validate_split(Tables(spark, tables_dir).read("event_rows")), keep=[])
    path = ws.path("outputs", "accepted_csv")
    csv_io.csv_sink(accepted, path)
    return csv_io.csv_read(spark, path)


def triage_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release the rows of the gate batch that break no check to production; quarantine the others with their checks."""
    ws = Workspace(spark)
    path = ws.staging("triaged")
    batch = stage_gate_batch(spark, Tables(spark, tables_dir).read("event_rows"), ws)
    layer.table_overwrite(quality.broken_checks(batch), path)
    triaged = layer.table_scan(spark, path).withColumn("released", F.size("failed_checks") == 0)
    layer.parquet_sink(triaged.where("released").select(*FIELDS), ws.production)
    csv_io.csv_sink(triaged.where("NOT released").select(*FIELDS, F.array_join("failed_checks", ",").alias("failed_checks")),
                    ws.quarantine)
    return triaged.select("row_seq", "failed_checks", "released")
