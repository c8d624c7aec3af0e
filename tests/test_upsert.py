"""Upserts and change batches on small made-up silver rows."""

import random
from pathlib import Path

import pytest
from spark_curate.plans.lakehouse import change_silver
from spark_curate.schema import FIELDS, SILVER_COLUMNS
from spark_curate.session import Workspace

SILVER = ", ".join(f"{c} {'date' if c.endswith('_date') else 'int' if c == 'duration_days' else 'string'}"
                   for c in SILVER_COLUMNS)


def silver_row(rid, venue="v", city="c", title="t"):
    return ("e", "type", title, None, None, "vt", venue, city, rid, None)


def change(rid, venue, city, batch=1, cid=0, title="junk"):
    return (cid, batch, "x", "x", title, "1/1/2026", "1/3/2026", "x", venue, city, rid)


CHANGES = "change_id long, batch_no int, " + ", ".join(f"{f} string" for f in FIELDS)


def test_batches_apply_in_order_and_refuse_ambiguous(spark):
    ws = Workspace(spark)
    silver = spark.createDataFrame([silver_row("A"), silver_row("B")], SILVER)
    changes = spark.createDataFrame([
        change("A", "a2", "c2", batch=2, cid=1),
        change("A", "a1", "c1", batch=1, cid=2),
        change("B", "b3", "c3", batch=3, cid=3),
        change("B", "b4", "c4", batch=3, cid=4),
        change("N", "n1", "n1", batch=1, cid=5),
        change("N", "n4", "n4", batch=4, cid=6),
    ], CHANGES)
    changed = change_silver(silver, changes, ws)
    outcomes = changed.outcomes
    got = {r["request_id"]: (r["venue"], r["city"]) for r in changed.final().collect()}
    assert got == {"A": ("a2", "c2"), "B": ("v", "c"), "N": ("n4", "n4")}
    assert [tuple(r) for r in outcomes.orderBy("batch_no").collect()] == [
        (1, True, 2), (2, True, 1), (3, False, 0), (4, True, 1)]


def random_changes(seed, batches=7):
    rng = random.Random(seed)
    return [change(rng.choice(["A", "B", "N", "M", "O", None]), rng.choice(["x", "y", None]), "c", batch=b, cid=b * 10 + i)
            for b in range(1, batches) for i in range(rng.randint(1, 3))]


def stored_files(path):
    return {str(f) for f in Path(path).rglob("*.parquet")}
