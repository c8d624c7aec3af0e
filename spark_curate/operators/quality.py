"""Data-quality checks on a batch: six dimensions, four expectations and one verdict.

A report takes one pass over its batch: row-level violations are counted along with the
rows of each key, which the two key-level checks (consistency and uniqueness) need, with
map-side combining so that a hot key does not land whole in one task.  Every check
always runs; a check passes only with zero violations.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_curate.functions import rules

DIMENSIONS = "dimensions"
EXPECTATIONS = "expectations"


@dataclass(frozen=True)
class RowCheck:
    """A check that counts violating rows (or cells); counts of parts of a table add up to its own."""

    suite: str
    name: str
    violations: Column


def duration_off(start="start_date", end="end_date", low: int = 0, high: int = 90) -> Column:
    """Whether end minus start (no plus one) is outside [low, high]; unreadable dates never are."""
    days = F.datediff(rules.parse_date(F.col(end)), rules.parse_date(F.col(start)))
    return (days < low) | (days > high)


def date_off(column="start_date", low=_dt.date(2026, 1, 1), high=_dt.date(2027, 12, 31)) -> Column:
    d = rules.parse_date(F.col(column))
    return (d < F.lit(low)) | (d > F.lit(high))


def id_off(column="request_id") -> Column:
    return ~F.coalesce(rules.stored_id_matches(F.col(column)), F.lit(False))


def completeness(columns=("entity", "title", "request_id")) -> RowCheck:
    """Null cells in the columns, summed; whitespace is not null."""
    total = sum((F.count_if(F.col(c).isNull()) for c in columns), F.lit(0))
    return RowCheck(DIMENSIONS, "completeness", total)


def accuracy(**limits) -> RowCheck:
    """Rows whose duration is negative or too long."""
    return RowCheck(DIMENSIONS, "accuracy", F.count_if(duration_off(**limits)))


def timeliness(**limits) -> RowCheck:
    """Rows whose start date lies outside the expected years; end dates are ignored."""
    return RowCheck(DIMENSIONS, "timeliness", F.count_if(date_off(**limits)))


def validity(column="request_id") -> RowCheck:
    """Stored ids that are not the id pattern (one trailing line feed allowed); null violates."""
    return RowCheck(DIMENSIONS, "validity", F.count_if(id_off(column)))


def expect_not_null(column: str) -> RowCheck:
    return RowCheck(EXPECTATIONS, f"not_null_{column}", F.count_if(F.col(column).isNull()))


def expect_regex(column: str = "request_id") -> RowCheck:
    """Like validity, but null values are skipped."""
    c = F.col(column)
    return RowCheck(EXPECTATIONS, f"regex_{column}", F.count_if(c.isNotNull() & ~rules.stored_id_matches(c)))


def default_row_checks() -> list[RowCheck]:
    return [
        completeness(),
        accuracy(),
        timeliness(),
        validity(),
        expect_not_null("request_id"),
        expect_not_null("entity"),
        expect_not_null("city"),
        expect_regex("request_id"),
    ]


def _as_rows(agg: DataFrame, named: list[tuple[str, str, str]], by: list[str] = [], verdict: bool = False) -> DataFrame:
    """Unpivot one row of counts for each batch into (by, suite, check_name, violations, passed) rows.

    ``verdict`` adds the row 'gate', which counts the failed checks and passes if there are none.
    """
    def entry(suite: str, name: str, violations: Column) -> Column:
        return F.struct(F.lit(suite).alias("suite"), F.lit(name).alias("check_name"), violations.cast("long").alias("violations"))

    entries = [entry(suite, name, F.col(col)) for suite, name, col in named]
    if verdict:
        failed = sum((F.when(F.col(col) > 0, 1).otherwise(0) for *_, col in named), F.lit(0))
        entries.append(entry("gate", "gate", failed))
    return agg.select(*by, F.inline(F.array(*entries))).withColumn("passed", F.col("violations") == 0)


def run_row_checks(df: DataFrame, checks: list[RowCheck]) -> DataFrame:
    agg = df.agg(*[c.violations.alias(f"_c{i}") for i, c in enumerate(checks)])
    return _as_rows(agg, [(c.suite, c.name, f"_c{i}") for i, c in enumerate(checks)])


def key_checks(df: DataFrame, key: str = "request_id", dependent: str = "city") -> DataFrame:
    """consistency (keys with two or more distinct non-null dependents) and uniqueness (rows after the first per key)."""
    per_pair = df.groupBy(key, dependent).agg(F.count(F.lit(1)).alias("n"))
    per_key = per_pair.groupBy(key).agg(
        F.sum("n").alias("n"), F.count(F.col(dependent)).alias("n_dependent")
    )
    agg = per_key.agg(
        F.count_if(F.col(key).isNotNull() & (F.col("n_dependent") >= 2)).alias("consistency"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("uniqueness"),
    )
    return _as_rows(agg, [(DIMENSIONS, "consistency", "consistency"), (DIMENSIONS, "uniqueness", "uniqueness")])


def quality_report(df: DataFrame, row_checks: list[RowCheck] | None = None, by: list[str] | None = None,
                   key: str = "request_id", dependent: str = "city") -> DataFrame:
    """One row per check plus a 'gate' row: failed-check count and the AND of all verdicts.

    All checks share one pass: rows are counted by key and dependent, then by key, then in total. ``by``
    names columns that tell several batches apart, each of which gets its own report. An empty table is
    one clean batch without ``by``, and none with it.
    """
    checks, by = row_checks or default_row_checks(), by or []
    counts = [f"_c{i}" for i in range(len(checks))]
    per_pair = df.groupBy(*by, key, dependent).agg(
        F.count(F.lit(1)).alias("_n"), *[c.violations.alias(name) for c, name in zip(checks, counts)])
    per_key = per_pair.groupBy(*by, key).agg(
        F.sum("_n").alias("_n"), F.count(dependent).alias("_dependents"), *[F.sum(c).alias(c) for c in counts])
    total = per_key.groupBy(*by).agg(
        F.count_if(F.col(key).isNotNull() & (F.col("_dependents") >= 2)).alias("_consistency"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("_uniqueness"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])
    named = [(c.suite, c.name, count) for c, count in zip(checks, counts)]
    named += [(DIMENSIONS, "consistency", "_consistency"), (DIMENSIONS, "uniqueness", "_uniqueness")]
    return _as_rows(total, named, by, verdict=True)


def single_check(df: DataFrame, check: RowCheck) -> DataFrame:
    return run_row_checks(df, [check]).select("check_name", "violations", "passed")


def broken_checks(batch: DataFrame, key: str = "request_id", dependent: str = "city", order_by: str = "row_seq") -> DataFrame:
    """Add ``failed_checks``, the names of the checks that each row of the batch breaks.

    Rows without any pass every check together.  Of rows with one key only the first is unique;
    all rows of a key with several dependents are inconsistent.  Only repeated keys are joined back,
    and rows without a key are compared with the first of them instead.
    """
    first_without_key = batch.where(F.col(key).isNull()).agg(F.min(order_by)).scalar()
    repeated = (batch.where(F.col(key).isNotNull()).groupBy(key)
                .agg(F.count("*").alias("_n"), F.min(order_by).alias("_first"),
                     (F.min(dependent) != F.max(dependent)).alias("_differs"))
                .where("_n > 1").drop("_n"))
    keyed = batch.where(F.col(key).isNotNull()).join(repeated, key, "left").select(*batch.columns, "_first", "_differs")
    rest = batch.where(F.col(key).isNull()).withColumns({"_first": first_without_key, "_differs": F.lit(False)})
    breaks = {
        "completeness": F.col("entity").isNull() | F.col("title").isNull() | F.col("request_id").isNull(),
        "accuracy": duration_off(),
        "consistency": F.col("_differs"),
        "timeliness": date_off(),
        "uniqueness": F.col(order_by) > F.col("_first"),
        "validity": id_off(),
        "not_null_city": F.col("city").isNull(),
    }
    names = F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in breaks.items()]))
    return keyed.unionByName(rest).withColumn("failed_checks", names).drop("_first", "_differs")
