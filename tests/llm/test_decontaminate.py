import random
import re

import pytest

from spark_curate.llm.decontaminate import find_benchmark_text, remove_benchmark_text
from tests.llm.rows import documents, odd_texts


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_hits(text, items, window):
    words, hit, names = plain_words(text), set(), set()
    for name, item in items:
        own = plain_words(item)
        n = min(window, len(own))
        windows = {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if own else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i:i + n]) in windows:
                hit.update(range(i, i + n))
                names.add(str(name))
    return len(words), hit, sorted(names)


@pytest.mark.parametrize("per_pass", [200_000, 40])
def test_hits_equal_brute_force(spark, monkeypatch, per_pass):
    monkeypatch.setattr("spark_curate.llm.decontaminate.WORDS_PER_PASS", per_pass)
    rng = random.Random(4)
    make = lambda n: " ".join(rng.choice(["a", "B", "c-d", "é", "1"]) for _ in range(n))
    items = [(i, make(rng.choice([1, 3, 9, 10, 25]))) for i in range(14)] + [(20, None), (21, ""), (22, "?!"), (3, "a a a a")]
    texts = [t[:3000] if t else t for t in odd_texts()[:30]] + [make(60) for _ in range(25)]
    texts += [f"Before. {text}, after" for _, text in items]
    table = spark.createDataFrame(items, "item_id long, text string")
    for window in (4, 10):
        rows = {r["doc_id"]: r for r in find_benchmark_text(documents(spark, texts), table, window).collect()}
        for i, text in enumerate(texts):
            n, hit, names = plain_hits(text, items, window)
            found = {k for r in rows[i]["hits"] for k in range(r["start"], r["end"])}
            assert (rows[i]["n_words"], found, rows[i]["items"]) == (n, hit, ",".join(names))


def test_passages_are_cut_and_covered_documents_dropped(spark):
    passage = "One two three, four five six seven eight nine ten eleven."
    table = spark.createDataFrame([(1, passage)], "item_id long, text string")
    around = "This is some text of its own that goes on for a good while before it comes to an end"
    found = find_benchmark_text(documents(spark, [f"{around}: {passage} {around}", passage, around, None]), table)
    kept = {r["doc_id"]: r["text"] for r in remove_benchmark_text(found).collect()}
    assert kept == {0: f"{around}: . {around}", 2: around, 3: None}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_text(documents(spark, []), empty).count() == 0
    assert {r["items"] for r in find_benchmark_text(documents(spark), empty).collect()} == {""}
