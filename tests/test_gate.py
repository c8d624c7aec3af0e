"""The quality gate routes a whole batch and audits the run.  Rows are made up."""

import datetime as dt

from spark_curate.plans.gate import run_gate
from spark_curate.schema import FIELDS
from spark_curate.session import Workspace

COLS = "row_seq long, " + ", ".join(f"{f} string" for f in FIELDS)


def _row(i, rid=None, city="City"):
    return (i, "Body", "Talk", "Title", "1/4/2026", "1/5/2026", "Hall", "Venue", city, rid or f"GOV-2026-{i:04d}")


def test_clean_batch_goes_to_production(spark):
    ws = Workspace(spark)
    raw = spark.createDataFrame([_row(1), _row(2), _row(2)], COLS)  # one exact copy
    times = iter([dt.datetime(2026, 1, 1, 0, 0, 1)])
    out = run_gate(spark, raw, ws, run_id="r1", clock=lambda: next(times))
    assert out["passed"] and out["destination"] == "production" and out["rows"] == 2
    assert spark.read.parquet(ws.production).count() == 2
    audit = sorted((r["state"], r["row_count"]) for r in out["audit"].collect())
    assert audit == [("COMPLETE", 2), ("START", 2)]


def test_dirty_batch_goes_to_quarantine_only(spark):
    ws = Workspace(spark)
    raw = spark.createDataFrame([_row(1), _row(2, rid="GOV-2026-0001", city="Elsewhere")], COLS)
    out = run_gate(spark, raw, ws)
    report = {r["check_name"]: r["violations"] for r in out["report"].collect()}
    assert not out["passed"] and out["destination"] == "quarantine"
    assert report["consistency"] == 1 and report["uniqueness"] == 1 and report["gate"] == 2
    assert spark.read.option("header", True).csv(ws.quarantine).count() == 2
    import os

    assert not os.path.exists(ws.production.replace("file:", ""))
    assert sorted(r["state"] for r in out["audit"].collect()) == ["FAIL", "START"]


def test_audit_times_are_utc_wherever_the_job_starts(spark, monkeypatch):
    import datetime as dt
    import time

    from pyspark.sql import functions as F

    from spark_curate.plans.gate import audit_events
    from spark_curate.session import Workspace

    monkeypatch.setenv("TZ", "Asia/Riyadh")
    time.tzset()
    try:
        before = int(dt.datetime.now(dt.timezone.utc).timestamp())
        seconds = [r[0] for r in audit_events(spark, True, 1, Workspace(spark)).select(F.unix_timestamp("event_time")).collect()]
        assert all(before <= s <= before + 60 for s in seconds)
    finally:
        monkeypatch.undo()
        time.tzset()


def test_triage_releases_only_rows_that_pass_every_check(spark, tmp_path, odd):
    from spark_curate.operators import quality
    from spark_curate.plans.gate import triage_quarantine

    no_id = (8, "Body", "Talk", "Title", "1/4/2026", "1/5/2026", "Hall", "Venue", None, None)
    late = (11, "Body", "Talk", None, "1/4/2028", "9/5/2028", "Hall", "Venue", "City", "GOV-2026-0011")
    rows = [_row(1), _row(2, "GOV-2026-0001", "Elsewhere"), _row(3), _row(3), (4, "Other", *_row(3)[2:]), _row(5, "bad"),
            no_id, (9, *no_id[1:4], "x", *no_id[5:]), late, _row(12, city=None)]
    spark.createDataFrame(rows, COLS).write.parquet(f"{tmp_path}/event_rows.parquet")
    found = {r["row_seq"]: (r["failed_checks"], r["released"]) for r in triage_quarantine(spark, str(tmp_path)).collect()}
    assert found == {
        1: (["consistency"], False),
        2: (["consistency", "uniqueness"], False),
        3: ([], True),
        4: (["uniqueness"], False),
        5: (["validity"], False),
        8: (["completeness", "validity", "not_null_city"], False),
        9: (["completeness", "uniqueness", "validity", "not_null_city"], False),
        11: (["completeness", "accuracy", "timeliness"], False),
        12: (["not_null_city"], False),
    }
    released = triage_quarantine(spark, odd).where("released").select("row_seq")
    batch = spark.read.parquet(f"{odd}/event_rows.parquet").join(released, "row_seq", "left_semi")
    assert released.count() and quality.quality_report(batch).where("NOT passed").count() == 0


def test_a_failed_gate_raises_after_routing(spark, tmp_path):
    import pytest

    from spark_curate.plans.gate import QualityGateFailed, quality_gate_or_fail

    spark.createDataFrame([_row(1, "bad")], COLS).write.parquet(f"{tmp_path}/bad/event_rows.parquet")
    with pytest.raises(QualityGateFailed, match="1 rows"):
        quality_gate_or_fail(spark, f"{tmp_path}/bad")
    spark.createDataFrame([_row(1)], COLS).write.parquet(f"{tmp_path}/good/event_rows.parquet")
    assert quality_gate_or_fail(spark, f"{tmp_path}/good").where("NOT passed").count() == 0
