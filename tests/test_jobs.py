"""Jobs that combine several operators, compared with plain computations over the same tables."""

import csv
import datetime as dt
import io
import json
from collections import Counter

import pytest

from spark_curate.plans import gate, gated, lakehouse, search
from spark_curate.schema import CSV_NULL_TOKENS, FIELDS, MESSAGE_SCHEMA
from spark_curate.session import Workspace


def rows(df, *columns):
    return Counter(tuple(map(str, r)) for r in df.select(*columns or df.columns).collect())


def read_exports(spark, tables):
    """(file_id, record_no, cells) by Python's own CSV reader."""
    for file in spark.read.parquet(f"{tables}/export_files.parquet").collect():
        lines = list(csv.reader(io.StringIO(file["content"].removeprefix("﻿"), newline="")))
        yield file["file_id"], lines[0], [[None if c == "" or c in CSV_NULL_TOKENS else c for c in line] for line in lines[1:] if line]


def test_gold_counts_follow_all_change_batches(spark, odd):
    silver = lakehouse.apply_changes(spark, odd).select("city", "event_type").collect()
    expected = {(d, r) for d in ("city", "event_type") for r in Counter(s[d] for s in silver).items()}
    gold = {(r["dimension"].removeprefix("events_by_"), (r["value"], r["events"])) for r in lakehouse.lakehouse_build(spark, odd).collect()}
    assert {g for g in gold if g[1][0] is not None} == {e for e in expected if e[1][0] is not None}


EVENT = dict(zip(FIELDS, ["Body", "Talk", "Bridges", "1/4/2026", "1/5/2026", "Hall", "Centre", "Riyadh", ""]))


@pytest.fixture
def small_registry(spark):
    """Three clean events, made up for the test, with all tables that the whole run reads."""
    def write(ids):
        folder = Workspace(spark).path("tables")
        events = [EVENT | {"request_id": i, "title": f"Bridges {n}"} for n, i in enumerate(ids)]
        fields = ", ".join(f"{f} string" for f in FIELDS)
        utc = dt.datetime(2026, 1, 1)
        vectors = [(n, f"{i}_0", i, 0, [1.0, float(n)], utc) for n, i in enumerate(ids)]
        vectors += [(90, f"{ids[0]}_0", ids[0], 0, [0.0, 5.0], utc + dt.timedelta(days=1)), (91, f"{ids[0]}_0", ids[0], 0, [3.0, 0.0], utc),
                    (92, f"{ids[0]}_0", ids[0], 0, None, utc + dt.timedelta(days=2)), (93, "lost_0", "lost", 0, [1.0, 1.0], utc)]
        tables = {
            "event_rows": ([(n, *e.values()) for n, e in enumerate(events)], f"row_seq long, {fields}"),
            "event_messages": ([("t", 0, n, utc, None, json.dumps(e).encode()) for n, e in enumerate(events)], MESSAGE_SCHEMA),
            "event_changes": ([], f"change_id long, batch_no int, changed_at timestamp, {fields}"),
            "search_queries": ([(1, utc, "en", "bridges 1", [0.0, 1.0]), (2, utc, "en", None, None)],
                               "query_id long, asked_at timestamp, lang string, query_text string, embedding array<float>"),
            "chunk_vectors": (vectors, "vec_id long, chunk_id string, request_id string, chunk_no int, embedding array<float>, indexed_at timestamp"),
            "encoder_weights": ([(1, "bridges", [1.0] * 32)], "piece_id long, piece string, weights array<float>"),
        }
        for name, (found, schema) in tables.items():
            spark.createDataFrame(found, schema).write.parquet(f"{folder}/{name}.parquet")
        return folder

    return write


def test_search_jobs(spark, small_registry):
    tables = small_registry(["GOV-2026-0000", "GOV-2026-0001", "GOV-2026-0002"])
    index = {r["chunk_id"]: r["embedding"] for r in search.vector_index(spark, tables).collect()}
    assert index.keys() == {f"GOV-2026-000{n}_0" for n in range(3)}
    assert index["GOV-2026-0000_0"] == [0.0, 1.0]  # the latest vector that is not null
    hits = search.hybrid_candidates(spark, tables).orderBy("rank").collect()
    assert {r["query_id"] for r in hits} == {1} and [r["rank"] for r in hits] == list(range(1, len(hits) + 1))
    assert all(r["text"] and r["chunk_id"].startswith(r["doc_id"]) for r in hits)
    summary = search.retrieval_summary(spark, tables).first()
    assert (summary["queries"], summary["scored"]) == (2, 1)
    answer = search.hybrid_retrieve(spark, tables).collect()
    assert [r["query_id"] for r in answer] == [1] and len(answer[0]["chunk_ids"]) == 3 and "bridges 1" in answer[0]["prompt"]


def test_retrieval_runs_only_after_a_passed_gate(spark, small_registry):
    def stages(tables):
        return {r["stage"]: (r["status"], r["rows"]) for r in gated.gated_run(spark, tables).collect()}

    clean = stages(small_registry(["GOV-2026-0000", "GOV-2026-0001"]))
    assert clean.pop("retrieval")[0] == "done"
    assert clean == {"ingest": ("done", 2), "lakehouse": ("done", 2), "quality_gate": ("done", 2)}
    broken = small_registry(["GOV-2026-0000", "bad"])
    assert stages(broken) == {"ingest": ("done", 1), "lakehouse": ("done", 1), "quality_gate": ("failed", 2), "retrieval": ("skipped", None)}
    with pytest.raises(gate.QualityGateFailed):
        gated.run_gated_or_fail(spark, broken)
