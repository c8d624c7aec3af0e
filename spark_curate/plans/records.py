"""Row-level jobs over the raw registry rows: rules, transforms, deduplication and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_curate.functions import messages
from spark_curate.operators import dedup, profile, transform, validate
from spark_curate.schema import FIELDS
from spark_curate.session import Tables


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).read("event_rows")


def rule_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate.rule_required(_rows(spark, tables_dir), keep=["row_seq"])


def rule_not_blank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate.rule_not_blank(_rows(spark, tables_dir), keep=["row_seq"])


def rule_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate.rule_pattern(_rows(spark, tables_dir), keep=["row_seq"])


def rule_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate.rule_date(_rows(spark, tables_dir), keep=["row_seq"])


def validate_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate.validate_split(_rows(spark, tables_dir))


def parse_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transform.parse_dates(_rows(spark, tables_dir)).select("row_seq", "start_date", "end_date")


def normalize_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transform.normalize_whitespace(_rows(spark, tables_dir)).select("row_seq", "title")


def duration_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    dated = transform.parse_dates(_rows(spark, tables_dir))
    return transform.with_duration(dated).select("row_seq", "duration_days")


def dedup_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup.dedup_by_key(_rows(spark, tables_dir), keys=["request_id"], order_by="row_seq",
                              columns=["row_seq", *FIELDS])


def dedup_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup.dedup_exact(_rows(spark, tables_dir))


def profile_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_table(_rows(spark, tables_dir))


def profile_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_duplicates(_rows(spark, tables_dir))


def json_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every registry row as one UTF-8 JSON object of its nine fields."""
    return _rows(spark, tables_dir).select("row_seq", messages.encode().alias("msg_value"))
