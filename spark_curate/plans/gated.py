"""The whole registry run: ingest, lakehouse, quality gate and, only after a passed gate, retrieval.

Stages share one run folder and run in order; each writes the outputs of its own
job.  A failed gate routes the batch to quarantine, audits the run and skips
retrieval; ``run_gated_or_fail`` then raises so that a scheduler marks the run failed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_curate.plans.gate import QualityGateFailed, run_gate
from spark_curate.plans.ingest import run_ingest
from spark_curate.plans.lakehouse import build_lakehouse
from spark_curate.plans.search import Corpus
from spark_curate.session import Tables, Workspace
from spark_curate.sources import tables as layer

STAGES_SCHEMA = "stage string, status string, rows long"


def run_stages(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> tuple[DataFrame, bool]:
    ws = ws or Workspace(spark)
    t = Tables(spark, tables_dir)
    stages = []
    ingest = run_ingest(spark, tables_dir, ws)
    stages.append(("ingest", "done", int(ingest["counts"].first()["accepted"])))
    _, silver = build_lakehouse(spark, t, ws)
    stages.append(("lakehouse", "done", silver.count()))
    gate = run_gate(spark, t.read("event_rows"), ws)
    stages.append(("quality_gate", "done" if gate["passed"] else "failed", gate["rows"]))
    if gate["passed"]:
        corpus = Corpus.open(spark, tables_dir, ws)
        path = ws.path("search", "candidates")
        layer.table_overwrite(corpus.candidates(), path)
        stages.append(("retrieval", "done", layer.table_scan(spark, path).count()))
    else:
        stages.append(("retrieval", "skipped", None))
    return spark.createDataFrame(stages, STAGES_SCHEMA), gate["passed"]


def gated_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per stage: stage, status ('done', 'failed' or 'skipped') and rows."""
    return run_stages(spark, tables_dir)[0]


def run_gated_or_fail(spark: SparkSession, tables_dir: str) -> DataFrame:
    stages, passed = run_stages(spark, tables_dir)
    if not passed:
        raise QualityGateFailed("quality gate failed; retrieval was skipped")
    return stages
