"""Each query with an SQL statement of its result returns the same multiset of rows as DuckDB over the same tables."""

import os

import pytest

from spark_curate.plans import gate, lakehouse, records, search
from tests.compare import PLANS, assert_same, expected_sql

JOBS = {
    "rule_required": records.rule_required,
    "rule_not_blank": records.rule_not_blank,
    "rule_pattern": records.rule_pattern,
    "rule_date": records.rule_date,
    "validate_split": records.validate_split,
    "parse_dates": records.parse_dates,
    "normalize_whitespace": records.normalize_whitespace,
    "duration_days": records.duration_days,
    "dedup_by_key": records.dedup_by_key,
    "dedup_exact": records.dedup_exact,
    "profile_table": records.profile_table,
    "profile_duplicates": records.profile_duplicates,
    "check_completeness": gate.check_completeness,
    "check_accuracy": gate.check_accuracy,
    "check_consistency": gate.check_consistency,
    "check_timeliness": gate.check_timeliness,
    "check_uniqueness": gate.check_uniqueness,
    "check_validity": gate.check_validity,
    "expect_not_null": gate.expect_not_null,
    "expect_regex": gate.expect_regex,
    "quality_report": gate.quality_report,
    "bronze_layer": lakehouse.bronze_layer,
    "silver_layer": lakehouse.silver_layer,
    "table_scan": lakehouse.table_scan,
    "table_overwrite": lakehouse.table_overwrite,
    "count_by_city": lakehouse.count_by_city,
    "count_by_type": lakehouse.count_by_type,
    "top_groups": lakehouse.top_groups,
    "top_valid_cities": lakehouse.top_valid_cities,
    "merge_upsert": lakehouse.merge_upsert,
    "lookup_keys": lakehouse.lookup_keys,
    "gold_layer": lakehouse.gold_layer,
    "render_documents": search.render_documents,
    "chunk_sentences": search.chunk_sentences,
    "tokenize": search.tokenize,
    "bm25_index": search.bm25_index,
    "bm25_search": search.bm25_search,
    "knn_exact": search.knn_exact,
    "rrf_fuse": search.rrf_fuse,
}

NAMES = sorted(n for n in JOBS if os.path.exists(os.path.join(PLANS, f"{n}.sql")))


def test_every_sql_file_has_a_job():
    files = {f[:-4] for f in os.listdir(PLANS) if f.endswith(".sql")}
    assert files <= set(JOBS), files - set(JOBS)


@pytest.mark.parametrize("name", NAMES)
def test_matches_expected_sql(spark, sf001, name):
    assert_same(JOBS[name](spark, sf001), sf001, expected_sql(name))


@pytest.mark.parametrize("name", [n for n in NAMES if n in {
    "validate_split", "silver_layer", "quality_report", "dedup_by_key", "dedup_exact", "profile_duplicates",
    "top_valid_cities", "render_documents", "rule_date", "rule_pattern", "tokenize", "chunk_sentences",
    "bm25_search", "knn_exact", "rrf_fuse", "merge_upsert", "gold_layer"}])
def test_matches_expected_sql_on_odd_rows(spark, odd, name):
    assert_same(JOBS[name](spark, odd), odd, expected_sql(name))
