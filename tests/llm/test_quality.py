import re
from collections import Counter

from pyspark.sql import functions as F

from spark_curate.llm.quality import POLICIES, ablations, passes, quality_ledger, rule_mask
from tests.llm.rows import documents, odd_texts

WORD = r"[^\x20\x09-\x0D]+"


def plain_measures(text):
    text = text or ""
    words = re.findall(WORD, text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    lines, seen, again = text.split("\n"), set(), 0
    for line in lines:
        if re.search(WORD, line):
            again += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated))


def test_measures_and_base_rules_equal_a_plain_version(spark):
    texts = odd_texts()
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rows = {r["doc_id"]: r for r in quality_ledger(documents(spark)).withColumn("good", passes("base")).collect()}
    for i, text in enumerate(texts):
        expected = plain_measures(text)
        assert tuple(rows[i][c] for c in columns) == expected
        assert rows[i]["good"] == (not (expected[0] < 10 or 100 * expected[4] > 20 * expected[0]))


def test_ablations_count_what_only_one_rule_rejects(spark):
    ledger = quality_ledger(documents(spark))
    found = {r["rule"]: (r["n_failed"], r["n_only"]) for r in ablations(ledger, "v1").collect()}
    assert set(found) == set(POLICIES["v1"])
    for rule, counts in found.items():
        others = rule_mask(tuple(n for n in POLICIES["v1"] if n != rule))
        failed = ledger.where(F.col("failures").bitwiseAND(rule_mask((rule,))) != 0)
        assert counts == (failed.count(), failed.where(F.col("failures").bitwiseAND(others) == 0).count())


def test_symbols_and_capitals_are_rejected_and_prose_is_kept(spark):
    prose = ("The council opened the new bridge on Monday after two years of work. Costs rose because steel was scarce, "
             "and heavy rain kept the crews away for most of spring.")
    texts = [prose, prose.upper(), prose.replace(" ", "*** "), prose.replace(" ", " | "),
             " ".join(f"{word} {word}" for word in prose.split())]
    rows = quality_ledger(documents(spark, texts)).select("doc_id", passes("v1").alias("good")).collect()
    assert {r["doc_id"]: r["good"] for r in rows} == {0: True, 1: False, 2: False, 3: False, 4: False}


def test_empty_table(spark):
    assert quality_ledger(documents(spark, [])).count() == 0
