"""Spelling variants of the words of a corpus, found through partial signatures of their letters."""

from __future__ import annotations

from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_curate.llm.batches import stored

LETTERS = "[A-Za-zÀ-ÿ]+"

#: The letters of a word are dealt to so many parts. One edit changes two parts at most.
PARTS = 4


def count_words(runs: DataFrame, least_length: int, least_count: int, word: str = "word") -> DataFrame:
    """(word, n) of the distinct values of at least ``least_length`` characters and ``least_count`` rows."""
    return (runs.where(F.length(word) >= least_length).groupBy(F.col(word).alias("word"))
            .agg(F.count("*").alias("n")).where(F.col("n") >= least_count))


def letter_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every maximal run of Latin letters as ``word``, A-Z lower-cased, beside the other columns; null texts have none."""
    others = [c for c in docs.columns if c not in (text, "word")]
    runs = F.regexp_extract_all(text, F.lit(f"({LETTERS})"), F.lit(1))
    return docs.select(*others, F.explode(runs).alias("word")).withColumn(
        "word", F.translate("word", ascii_uppercase, ascii_lowercase))


def with_part_hashes(words: DataFrame) -> DataFrame:
    """Add ``parts``: one hash for each part of the word's letters.

    The word is a set of numbered letters: the second e is another element than the first. Each element
    belongs to one part, whatever the word, and a part's hash combines those of its elements.
    """

    def part(p: int) -> Column:
        own = F.filter("elements", lambda h: F.pmod(h, F.lit(PARTS)) == p)
        return F.aggregate(own, F.lit(0).cast("long"), lambda a, h: a.bitwiseXOR(h))

    numbered = F.transform("letters", lambda c, i: F.xxhash64(c, i - F.array_position("letters", c)))
    return (words.select("word", "n", F.array_sort(F.split("word", "")).alias("letters"))
            .withColumn("elements", numbered).withColumn("parts", F.array(*[part(p) for p in range(PARTS)]))
            .select("word", "n", "parts"))


def signatures(words: DataFrame, changed: int, length: Column, halves: list[Column]) -> DataFrame:
    """(signature, word, n): the word's letters without ``changed`` of the parts, for every such choice and either half."""
    choices = enumerate((half, left_out) for half in halves for left_out in combinations(range(PARTS), changed))
    made = [F.xxhash64(F.lit(k), length, half, *[F.col("parts")[p] for p in range(PARTS) if p not in left_out])
            for k, (half, left_out) in choices]
    return words.select("word", "n", F.explode(F.array(*made)).alias("signature"))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, other, other_n) for every two words one inserted, deleted or replaced character apart, both ways.

    A replaced letter changes two parts at most, and an inserted one changes one part. Either leaves
    the first or the second half of the longer word as it is. So words one edit apart share a signature
    of their length, a half and the parts left alone, and only words that share one are compared.
    """
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # a small file of words has many signatures, so it is dealt to all tasks first
    parts = stored(with_part_hashes(words.repartition(tasks, "word")), "letter_parts")
    length, rest = F.length("word"), F.lit(2**31 - 1)
    half, longer_half = F.floor(length / 2).cast("int"), F.floor((length + 1) / 2).cast("int")
    halves = [F.substring("word", F.lit(1), half), F.substring("word", half + 1, rest)]
    replaced = signatures(parts, 2, length, halves)
    longer = signatures(parts, 1, length, halves)
    shorter = signatures(parts, 1, length + 1, [F.substring("word", F.lit(1), longer_half), F.substring("word", longer_half, rest)])
    one_edit = F.levenshtein("word", "other", 1) == 1
    pairs = (replaced.join(_other(replaced), "signature").where((F.col("word") < F.col("other")) & one_edit)
             .union(longer.join(_other(shorter), "signature").where(one_edit)).drop("signature").distinct())
    return pairs.union(pairs.select("other", "other_n", "word", "n"))


def _other(entries: DataFrame) -> DataFrame:
    # the entries of a small file may be many, so they are never broadcast
    return entries.select("signature", F.col("word").alias("other"), F.col("n").alias("other_n")).hint("merge")


def spelling_variants(words: DataFrame, dominance: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for a table of distinct words, never null, and their counts.

    ``form`` is the near word with the most occurrences, the first in code-point order on ties, if it has
    at least ``dominance`` times as many as the word; else null. ``root`` is where the forms lead to.
    """
    words = stored(words.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), F.col("other").alias("form")))
    near = near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    dominant = -F.col("best.rank") >= F.col("n") * dominance
    near = stored(near.select("word", "n_near", F.when(dominant, F.col("best.form")).alias("form"),
                              F.when(dominant, -F.col("best.rank")).alias("form_n")), "near_words")
    roots = last_forms(near.where("form IS NOT NULL").select("word", "form"))
    return (words.join(near, "word", "left").join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for (word, form): each round follows twice as many forms as the one before.

    Counts grow along forms, so there are no circles and few rounds.
    """
    reached = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = reached.join(onward, "root", "left")
        if followed.where("next IS NOT NULL").isEmpty():
            return reached
        reached = stored(followed.select("word", F.coalesce("next", "root").alias("root")), "roots")
