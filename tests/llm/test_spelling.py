"""Spelling variants against brute force over all pairs of words."""

import random

from spark_curate.llm.spelling import count_words, letter_runs, spelling_variants


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def brute_force(counts):
    near = {w: sorted((-counts[o], o) for o in counts if one_edit(w, o)) for w in counts}
    form = {w: near[w][0][1] if near[w] and -near[w][0][0] >= 5 * counts[w] else None for w in counts}

    def root(w):
        return w if form[w] is None else root(form[w])

    return {w: (form[w], root(w), counts[w], len(near[w]), counts[form[w]] if form[w] else None) for w in counts}


def invented_words():
    """Few letters, so that many words are near, some of them anagrams; with repeated letters and accents."""
    rng = random.Random(8)
    words = {"".join(rng.choice("aabeéos") for _ in range(rng.randint(1, 7))) for _ in range(400)}
    words |= {"correct", "corect", "correcct", "corrext", "cortex", "àéîõü", "àéîõ", "a" * 300, "a" * 299, "aaaaaab", "aaaaab"}
    counts = {w: rng.choice([1, 2, 2, 5, 11, 60]) for w in sorted(words)}
    return counts | {"correct": 5000, "corect": 900, "corct": 100, "crct": 7}


def test_variants_equal_brute_force(spark):
    counts = invented_words()
    words = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, form string").repartition(3)
    found = {r["word"]: tuple(r)[1:] for r in spelling_variants(words).collect()}
    assert found == brute_force(counts)


def test_words_are_runs_of_latin_letters(spark):
    texts = ["Été ÉTÉ été's x2y naïve-NAÏVE", None, "", "42 中文", "İstanbul Kelvin"]
    docs = spark.createDataFrame([(k, t, "z") for k, t in enumerate(texts)], "doc_id long, text string, word string")
    runs = letter_runs(docs)
    assert sorted((r["doc_id"], r["word"]) for r in runs.collect()) == sorted([
        (0, "Été"), (0, "ÉtÉ"), (0, "été"), (0, "s"), (0, "x"), (0, "y"), (0, "naïve"), (0, "naÏve"), (4, "stanbul"), (4, "elvin")])
    assert {tuple(r) for r in count_words(runs, least_length=3, least_count=1).collect()} == {
        (w, 1) for w in ("Été", "ÉtÉ", "été", "naïve", "naÏve", "stanbul", "elvin")}


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
