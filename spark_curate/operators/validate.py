"""Record rules: required fields, non-blank text, the id pattern and the date rule.

Each rule is a Column expression, so validating a table is one narrow projection:
no shuffle, no Python, whole-stage code generation end to end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_curate.functions import rules, text
from spark_curate.schema import FIELDS

# Fields that must be non-blank after stripping, and are emitted stripped.
NOT_BLANK = ["entity", "title", "city"]
DATES = ["start_date", "end_date"]
STRIPPED_ON_ACCEPT = ["entity", "title", "start_date", "end_date", "city", "request_id"]


def rule_required(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """missing: the null fields in field order; passed when there is none."""
    missing = F.array_compact(F.array(*[F.when(F.col(f).isNull(), F.lit(f)) for f in FIELDS]))
    return df.select(*(keep or []), missing.alias("missing"), (F.size(missing) == 0).alias("passed"))


def rule_not_blank(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """entity, title, city stripped; passed when all three are non-empty after stripping."""
    stripped = {f: text.strip(F.col(f)) for f in NOT_BLANK}
    passed = F.lit(True)
    for f in NOT_BLANK:
        passed = passed & F.coalesce(F.length(stripped[f]) > 0, F.lit(False))
    return df.select(*(keep or []), *[stripped[f].alias(f) for f in NOT_BLANK], passed.alias("passed"))


def rule_pattern(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """request_id stripped; passed when it is exactly the id pattern (null fails)."""
    rid = text.strip(F.col("request_id"))
    passed = F.coalesce(rules.id_matches(rid), F.lit(False))
    return df.select(*(keep or []), rid.alias("request_id"), passed.alias("passed"))


def rule_date(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Both dates stripped, still strings; passed when both follow the date rule."""
    stripped = {f: text.strip(F.col(f)) for f in DATES}
    passed = rules.date_ok(stripped["start_date"]) & rules.date_ok(stripped["end_date"])
    return df.select(*(keep or []), *[stripped[f].alias(f) for f in DATES], passed.alias("passed"))


def field_error(field: str, missing: Column, wrong_type: Column | None = None) -> Column:
    """The one error a field may get, or null: missing, type, blank, date or pattern."""
    value = F.col(field)
    stripped = text.strip(value)
    if field in NOT_BLANK:
        bad = F.length(stripped) == 0
        kind = "blank"
    elif field in DATES:
        bad = ~rules.date_ok(stripped)
        kind = "date"
    elif field == "request_id":
        bad = ~F.coalesce(rules.id_matches(stripped), F.lit(False))
        kind = "pattern"
    else:
        bad = F.lit(False)
        kind = None
    err = F.when(missing, F.lit(f"missing:{field}"))
    if wrong_type is not None:
        err = err.when(wrong_type, F.lit(f"type:{field}"))
    if kind is not None:
        err = err.when(bad, F.lit(f"{kind}:{field}"))
    return err


def judge(
    df: DataFrame,
    keep: list[str],
    missing: dict | None = None,
    wrong_type: dict | None = None,
    malformed: Column | None = None,
) -> DataFrame:
    """Apply every rule; returns keep columns, accepted, errors, first_error and the nine fields.

    Accepted rows have entity, title, city, both dates and request_id stripped;
    rejected rows keep their stored values.  ``missing`` and ``wrong_type`` map a
    field to a Column that flags it; by default a field is missing when null.
    A row flagged by ``malformed`` gets the single error 'malformed'.
    """
    missing = missing or {f: F.col(f).isNull() for f in FIELDS}
    wrong_type = wrong_type or {}
    errors = F.array_compact(F.array(*[field_error(f, missing[f], wrong_type.get(f)) for f in FIELDS]))
    if malformed is not None:
        errors = F.when(malformed, F.array(F.lit("malformed"))).otherwise(errors)
    judged = df.select(*keep, *FIELDS, errors.alias("errors"))
    accepted = F.size("errors") == 0
    cleaned = [
        (F.when(accepted, text.strip(F.col(f))).otherwise(F.col(f)) if f in STRIPPED_ON_ACCEPT else F.col(f)).alias(f)
        for f in FIELDS
    ]
    return judged.select(
        *keep,
        accepted.alias("accepted"),
        F.col("errors"),
        F.get(F.col("errors"), 0).alias("first_error"),
        *cleaned,
    )


def validate_split(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Judge every row by the record rules; one row per input row."""
    return judge(df, keep if keep is not None else ["row_seq"])


def accepted_rows(judged: DataFrame, keep: list[str] | None = None) -> DataFrame:
    return judged.where("accepted").select(*(keep if keep is not None else ["row_seq"]), *FIELDS)


def rejected_rows(judged: DataFrame, keep: list[str] | None = None) -> DataFrame:
    return judged.where(~F.col("accepted")).select(
        *(keep if keep is not None else ["row_seq"]), "errors", "first_error", *FIELDS
    )
