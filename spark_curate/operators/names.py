"""One standard spelling for names that differ only in case, padding or marks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_curate.functions import text


def standard_spellings(df: DataFrame, fields: list[str]) -> DataFrame:
    """One row per field and distinct stored value: (field, spelling, standard, events).

    Values of a field with equal compared forms are one name.  Its standard is the spelling with
    the most rows, ties to the first in code-point order.  Null values and values of which nothing
    is left to compare have no standard.  Rows are counted first, so texts are compared once per
    spelling and a name that a third of all rows hold costs no more than a rare one.
    """
    values = F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("spelling")) for f in fields]))
    counts = df.select(values).groupBy("field", "spelling").agg(F.count(F.lit(1)).alias("events"))
    forms = counts.withColumn("form", text.compared_form(F.col("spelling")))
    best = F.min_by("spelling", F.struct(-F.col("events"), F.col("spelling")))
    standards = forms.where("form <> ''").groupBy("field", "form").agg(best.alias("standard"))
    return forms.join(standards, ["field", "form"], "left").select("field", "spelling", "standard", "events")


def count_by_standard(spellings: DataFrame, field: str) -> DataFrame:
    """Events per name of ``field`` under its standard spelling; values without one stand for themselves."""
    name = F.coalesce("standard", "spelling").alias(field)
    return spellings.where(F.col("field") == field).groupBy(name).agg(F.sum("events").alias("events"))
