"""Record rules, whitespace handling and quality checks on small literal inputs."""

import datetime as dt

from pyspark.sql import functions as F

from spark_curate.functions import rules, text
from spark_curate.operators import quality, validate
from spark_curate.schema import FIELDS


def test_id_pattern(spark):
    df = spark.createDataFrame(
        [("  GOV-2026-0040  ",), ("GOV-٢٠٢٦-٠٠٤٠",), ("gov-2026-0040",), (None,), ("GOV-2026-0001\n",), ("GOV-20260001",)],
        "request_id string",
    )
    out = [tuple(r) for r in validate.rule_pattern(df).collect()]
    assert out == [
        ("GOV-2026-0040", True), ("GOV-٢٠٢٦-٠٠٤٠", True), ("gov-2026-0040", False), (None, False),
        ("GOV-2026-0001", True), ("GOV-20260001", False),
    ]


def test_date_rule(spark):
    values = ["1/4/2026", "01/04/2026", "2/30/2026", "13/1/2026", "1/4/26", "1/4/2026 x", "2026-05-04", "TBD", "",
              "1/4/0000", "2/29/2028", None, " 1/4/2026"]
    df = spark.createDataFrame([(v,) for v in values], "d string")
    got = [r[0] for r in df.select(rules.parse_date(F.col("d"))).collect()]
    jan4 = dt.date(2026, 1, 4)
    assert got == [jan4, jan4, None, None, None, None, None, None, None, None, dt.date(2028, 2, 29), None, None]


def test_whitespace_strip_and_collapse(spark):
    # tab, a, two no-break spaces, b, newline; then U+001C and U+200B edges
    df = spark.createDataFrame([("\ta  b\n",), ("\u001cx\u001f",), ("​y​",), ("   ",), (None,)], "t string")
    got = [tuple(r) for r in df.select(text.strip(F.col("t")), text.collapse(F.col("t"))).collect()]
    assert got == [("a  b", "a b"), ("x", "x"), ("​y​", "​y​"), ("", ""), (None, None)]
    again = df.select(text.collapse(F.col("t")).alias("t")).select(text.collapse(F.col("t"))).collect()
    assert [r[0] for r in again] == ["a b", "x", "​y​", "", None]


def test_lower_has_no_final_sigma_rule(spark):
    df = spark.createDataFrame([("ΟΔΟΣ İstanbul",)], "t string")
    assert df.select(text.tokens(F.col("t"))).first()[0] == ["οδοσ", "i̇stanbul"]


def _rows(spark, rows):
    return spark.createDataFrame(rows, "row_seq long, " + ", ".join(f"{f} string" for f in FIELDS))


def test_validate_split_errors_in_field_order(spark):
    good = ["Body", "Talk", " Title ", "1/4/2026", "1/5/2026", "", "", " City ", " GOV-2026-0001 "]
    bad = [None, None, "  ", "2/30/2026", "TBD", "x", None, "", "gov-1"]
    out = validate.validate_split(_rows(spark, [(1, *good), (2, *bad)])).orderBy("row_seq").collect()
    assert out[0]["accepted"] and out[0]["errors"] == [] and out[0]["first_error"] is None
    assert (out[0]["title"], out[0]["city"], out[0]["request_id"], out[0]["venue"]) == ("Title", "City", "GOV-2026-0001", "")
    assert out[1]["errors"] == ["missing:entity", "missing:event_type", "blank:title", "date:start_date",
                                "date:end_date", "missing:venue", "blank:city", "pattern:request_id"]
    assert out[1]["first_error"] == "missing:entity" and out[1]["title"] == "  "


def test_key_checks_null_handling(spark):
    df = spark.createDataFrame(
        [(None, "x"), (None, "y"), ("GOV-2026-0001", "x"), ("GOV-2026-0001", None)], "request_id string, city string"
    )
    keyed = {r["check_name"]: r["violations"] for r in quality.key_checks(df).collect()}
    assert keyed == {"consistency": 0, "uniqueness": 2}
    rows = quality.run_row_checks(df, [quality.validity(), quality.expect_regex()]).collect()
    assert {r["check_name"]: r["violations"] for r in rows} == {"validity": 2, "regex_request_id": 0}


def test_accuracy_bounds(spark):
    df = spark.createDataFrame(
        [("1/1/2026", "4/1/2026"), ("1/1/2026", "4/2/2026"), ("1/2/2026", "1/1/2026"), ("bad", "1/1/2026")],
        "start_date string, end_date string",
    )
    assert quality.single_check(df, quality.accuracy()).first()["violations"] == 2
