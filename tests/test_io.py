"""CSV exports and outputs, guarded overwrites and schema-enforced appends.  The CSV texts are made up."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from spark_curate.schema import HEADER_MAP
from spark_curate.session import Workspace
from spark_curate.sources import tables as layer

ARABIC = list(HEADER_MAP)


def _files(spark, contents):
    return spark.createDataFrame([(i, f"exports/q{i}/f{i}.csv", c) for i, c in enumerate(contents)],
                                 "file_id long, file_name string, content string")


def _written(rng, n):
    """An invented export in which any cell may hold quotes, commas and line breaks, and the rows it holds."""
    end = rng.choice(["\n", "\r\n"])
    rows = [[rng.choice(["", "a", " b ", 'say "hi"', "x,y", "two\nlines", "two\r\nlines", "\n\n", '"', "\r", "عربي", "w " * 60])
             for _ in ARABIC] for _ in range(n)]
    out = io.StringIO(newline="")
    writer = csv.writer(out, lineterminator=end)
    writer.writerows([ARABIC, *rows])
    text = out.getvalue()
    return rng.choice(["", "\ufeff"]) + (text if rng.random() < 0.5 else text.removesuffix(end) + end * 2), rows


def test_refuse_to_overwrite_own_input(spark):
    path = Workspace(spark).path("t")
    spark.range(5).write.parquet(path)
    df = spark.read.parquet(path).withColumn("x", F.lit(1))
    with pytest.raises(layer.OwnInputError):
        layer.table_overwrite(df, path)
    assert spark.read.parquet(path).count() == 5


@pytest.mark.parametrize("name", ["with space", "عربي", "a%20b", "plus+and#"])
def test_own_input_is_found_under_any_name(spark, name):
    path = Workspace(spark).path(name)
    plain = path.removeprefix("file:")
    spark.range(5).write.parquet(path)
    for target in (path, plain, f"{plain}/", plain.rsplit("/", 1)[0]):
        with pytest.raises(layer.OwnInputError):
            layer.table_overwrite(spark.read.parquet(path), target)
    assert spark.read.parquet(path).count() == 5
    layer.table_overwrite(spark.read.parquet(path), path + "2")


def test_paths_without_a_scheme_belong_to_the_default_file_system(spark):
    conf = spark._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    conf.set("fs.viewfs.mounttable.shared.link./lake", "file:///tmp")
    conf.set("fs.defaultFS", "viewfs://shared/")
    try:
        assert layer.qualified_path(spark, "/lake/a b") == "viewfs://shared/lake/a b"
        assert layer.qualified_path(spark, "viewfs://shared/lake/a%20b", encoded=True) == "viewfs://shared/lake/a b"
    finally:
        conf.set("fs.defaultFS", before)


def test_append_to_an_unreadable_table_is_refused(spark):
    path = Workspace(spark).path("broken")
    spark.createDataFrame([("not parquet",)], "value string").write.text(path)
    with pytest.raises(Exception, match="(?i)infer|parquet|footer"):
        layer.append_enforced(spark.range(1), path)


def test_append_enforced(spark):
    path = Workspace(spark).path("bronze")
    spark.createDataFrame([(1, "a")], "row_seq long, entity string").write.parquet(path)
    with pytest.raises(layer.SchemaMismatchError):
        layer.append_enforced(spark.createDataFrame([("b", "x")], "entity string, budget string"), path)
    with pytest.raises(layer.SchemaMismatchError):
        layer.append_enforced(spark.createDataFrame([("b", 1)], "entity string, row_seq string"), path)
    layer.append_enforced(spark.createDataFrame([("b",)], "entity string"), path)
    assert sorted((tuple(r) for r in spark.read.parquet(path).collect()), key=repr) == [(1, "a"), (None, "b")]
