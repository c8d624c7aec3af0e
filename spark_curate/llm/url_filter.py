"""Allow or block URLs: by the longest fitting rule, else by what a tree of path templates has learnt.

Rules label the URLs they fit. The others are judged by the template of their path: per host, path
segments that are values of a variable become ``*`` if their labels are alike, and fixed ones, such as
sections, stay apart. A template is blocked when the smoothed share of its blocked labels is high.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_curate.llm.batches import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: (host, path prefix, verdict); a host stands for all its subdomains too.
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end; empty without ``://`` or for null."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict); null if none does."""
    found = F.lit(None)
    for rule_host, prefix, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(prefix)
        found = F.when(fits, F.struct(F.lit(rule_host + prefix).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def path_segments(path: Column) -> Column:
    """All segments of the path that are not empty, with every run of digits written as ``#``."""
    return F.filter(F.split(F.regexp_replace(path, "[0-9]+", "#"), "/"), lambda s: s != "")


def path_templates(paths: DataFrame, few_urls: int = 5, many_values: int = 20, least_labelled: int = 5, z: float = 1.96) -> DataFrame:
    """Add ``template`` to rows of (host, segments, urls, blocked, allowed), one level of the tree at a time.

    Where at least ``many_values`` segments below one parent have fewer than ``few_urls`` URLs each,
    these are taken for values of a variable, such as titles, and become ``*``. Those with labels
    join the others only if there are ``least_labelled`` of them and their shares of blocked labels
    differ no more than by chance (a chi-square test of homogeneity). All other segments stay literal.
    The tree is as deep as the paths; where fewer than ``many_values`` paths go on, all that is left
    of them is literal.
    """
    open_ = stored(paths.withColumn("template", F.array().cast("array<string>")), "url_shapes")
    labels, count, all_labels = F.col("_blocked") + F.col("_allowed"), F.col("_labelled"), F.col("_all_labels")
    rate = F.try_divide("_all_blocked", all_labels)
    chance = rate * (1 - rate) * (count - 1 + z * F.sqrt(2 * (count - 1)))
    alike = (count >= least_labelled) & (F.col("_squares") - rate * F.col("_all_blocked") <= chance + 1e-9 * all_labels)
    done, level = [], 0
    while True:
        done.append(open_.where(F.size("segments") <= level))
        open_ = open_.where(F.size("segments") > level)
        if len(open_.take(many_values)) < many_values:
            rest = F.slice("segments", level + 1, F.greatest(F.size("segments") - level, F.lit(0)))
            return reduce(DataFrame.union, [*done, open_.withColumn("template", F.concat("template", rest))])
        at = open_.withColumn("_segment", F.col("segments")[level])
        rare = at.groupBy("host", "template", "_segment").agg(
            F.sum("urls").alias("_urls"), F.sum("blocked").alias("_blocked"), F.sum("allowed").alias("_allowed")).where(F.col("_urls") < few_urls)
        variable = rare.groupBy("host", "template").agg(
            F.count("*").alias("_values"), F.count_if(labels > 0).alias("_labelled"), F.sum("_blocked").alias("_all_blocked"),
            F.sum(labels).alias("_all_labels"), F.sum(F.try_divide(F.col("_blocked") * F.col("_blocked"), labels)).alias("_squares"),
        ).where(F.col("_values") >= many_values).select("host", "template", F.coalesce(alike, F.lit(False)).alias("_alike"))
        merged = (rare.join(variable, ["host", "template"]).where(F.col("_alike") | (labels == 0))
                  .select("host", "template", "_segment", F.lit(True).alias("_merged")))
        named = F.array(F.when(F.col("_merged"), "*").otherwise(F.col("_segment")))
        # stored, as each level is read several times by the next
        open_ = stored(at.join(merged, ["host", "template", "_segment"], "left")
                       .select(*paths.columns, F.concat("template", named).alias("template")), "url_templates")
        level += 1


def template_verdicts(paths: DataFrame, strength: float = 2.0, limit: float = 0.8) -> DataFrame:
    """``verdict`` for each (host, segments), from the labels of its template.

    The share of blocked labels is smoothed by ``strength`` made-up labels, half of them blocked,
    so that a template with few or no labels is allowed.
    """
    grown = path_templates(paths)
    sums = grown.groupBy("host", "template").agg(F.sum("blocked").alias("blocked"), F.sum("allowed").alias("allowed"))
    share = (F.col("blocked") + strength / 2) / (F.col("blocked") + F.col("allowed") + strength)
    judged = sums.select("host", "template", F.when(share > limit, "block").otherwise("allow").alias("verdict"))
    return grown.join(judged, ["host", "template"]).select("host", "segments", "verdict")


def filter_urls(pages: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (null if none fits) and ``verdict`` to rows with a ``url``.

    URLs are first summed up by host and path shape, so the tree grows with the number of shapes
    and a busy host is one skewed key of a join at most, which Spark splits.
    """
    named = pages.drop("host", "path", "rule", "verdict").withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    ruled = named.withColumn("_rule", fitting_rule(F.col("host"), F.col("path"), rules)).withColumn(
        "_segments", path_segments(F.col("path")))
    paths = ruled.groupBy("host", F.col("_segments").alias("segments")).agg(
        F.count("*").alias("urls"),
        F.count_if(F.col("_rule.verdict") == "block").alias("blocked"),
        F.count_if(F.col("_rule.verdict") == "allow").alias("allowed"))
    learnt = template_verdicts(paths).select(
        "host", F.col("segments").alias("_segments"), F.col("verdict").alias("_learnt"))
    return (ruled.join(learnt, ["host", "_segments"], "left")
            .withColumns({"rule": F.col("_rule.rule"), "verdict": F.coalesce("_rule.verdict", "_learnt")})
            .drop("_rule", "_segments", "_learnt"))
