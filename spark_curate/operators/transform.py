"""Scalar transforms and projections: dates, whitespace, durations and key lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_curate.functions import rules, text


def parse_dates(df: DataFrame, columns=("start_date", "end_date")) -> DataFrame:
    """Replace date strings with dates read by the date rule; unreadable values become null."""
    return df.withColumns({c: rules.parse_date(F.col(c)) for c in columns})


def normalize_whitespace(df: DataFrame, columns=("title",)) -> DataFrame:
    """Strip and collapse whitespace runs to one space; idempotent."""
    return df.withColumns({c: text.collapse(F.col(c)) for c in columns})


def duration_days(start, end):
    """Inclusive length in days: a same-day event lasts 1; null when either date is null."""
    return (F.datediff(end, start) + F.lit(1)).cast("int")


def with_duration(df: DataFrame, start: str = "start_date", end: str = "end_date") -> DataFrame:
    return df.withColumn("duration_days", duration_days(F.col(start), F.col(end)))


def silver_fields(df: DataFrame) -> DataFrame:
    """Accepted records with real dates, collapsed titles and inclusive durations."""
    return with_duration(normalize_whitespace(parse_dates(df)))


def lookup_keys(df: DataFrame, keys: DataFrame, key: str = "request_id") -> DataFrame:
    """Rows whose key occurs in ``keys`` (a one-column DataFrame), each row once."""
    return df.join(keys.select(F.col(key)).where(F.col(key).isNotNull()), key, "left_semi").select(*df.columns)
