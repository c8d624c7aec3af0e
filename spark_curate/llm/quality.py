"""Document quality: every rule is evaluated once into a ledger, and policies are applied to the ledger.

The ledger keeps each document's measurements and one bit per failed rule. A policy is a named set
of rules, so a new version, or the effect of leaving a rule out, needs no second look at the texts.
"""

from __future__ import annotations

from collections import Counter
from itertools import accumulate
from operator import eq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_curate.llm.batches import with_batch_columns

WHITE_SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
LETTERS = CAPITALS + bytes(range(97, 123))
WINDOW = 5

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_letters", "n_capitals",
            "n_stutters"]


def measure(text: str | None) -> list[int]:
    """The ``MEASURES`` of one whole text; words are what stands between ASCII white space."""
    text = text or ""
    data = text.encode()
    words = data.split()
    joined = b" ".join(words)
    lines = [line for line in data.split(b"\n") if line.strip(WHITE_SPACE)]
    count = lambda chars: len(data) - len(data.translate(None, chars))
    return [len(words), len(text) - count(WHITE_SPACE), count(SYMBOLS), len(lines), len(lines) - len(set(lines)),
            repeated_words(words, joined), count(LETTERS), count(CAPITALS), sum(map(eq, words, words[1:]))]


def repeated_words(words: list[bytes], joined: bytes) -> int:
    """Words that lie in a window of five words which occurs twice or more in the text."""
    if len(words) <= WINDOW:
        return 0
    ends = list(accumulate((len(w) + 1 for w in words), initial=0))
    windows = [joined[a:b - 1] for a, b in zip(ends, ends[WINDOW:])]
    times = Counter(windows)
    if len(times) == len(windows):
        return 0
    covered, upto = 0, 0
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered += i + WINDOW - max(i, upto)
            upto = i + WINDOW
    return covered


def rules() -> dict[str, Column]:
    """What fails a document, by rule; the order gives each rule its bit, so new rules go last."""
    words = F.col("n_words")
    return {
        "few_words": words < 10,
        "repeated_words": 100 * F.col("n_repeat_words") > 20 * words,
        "many_symbols": 5 * F.col("n_symbols") > words,
        "repeated_lines": (F.col("n_lines") >= 4) & (2 * F.col("n_dup_lines") > F.col("n_lines")),
        "shouting": (F.col("n_letters") >= 40) & (10 * F.col("n_capitals") > 6 * F.col("n_letters")),
        "word_length": (F.col("word_chars") < 2 * words) | (F.col("word_chars") > 20 * words),
        "stuttering": 4 * F.col("n_stutters") > words,
    }


BASE = ("few_words", "repeated_words")
#: Policies by version; each names the rules that reject a document.
POLICIES = {"base": BASE, "v1": (*BASE, "many_symbols", "repeated_lines", "shouting", "word_length", "stuttering")}


def rule_mask(names: tuple[str, ...]) -> int:
    return sum(1 << i for i, name in enumerate(rules()) if name in names)


def quality_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements of every whole text and ``failures``, one bit per failed rule.

    A null or empty text has no words and fails ``few_words``.
    """
    measured = with_batch_columns(docs, [text], ", ".join(f"{m} long" for m in MEASURES),
                                  lambda texts: [list(c) for c in zip(*map(measure, texts))] or [[]] * len(MEASURES))
    bits = [F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(rules().values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures)


def passes(policy: str) -> Column:
    return F.col("failures").bitwiseAND(rule_mask(POLICIES[policy])) == 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: the documents it fails, and those that only it rejects.

    Documents are first counted by their failure bits, of which there are few.
    """
    names = POLICIES[policy]
    counted = ledger.groupBy(F.col("failures").bitwiseAND(rule_mask(names)).alias("failures")).agg(F.count("*").alias("n"))
    each = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(rule_mask((name,))).alias("bit")) for name in names])
    hit = F.col("failures").bitwiseAND(F.col("r.bit")) != 0
    return (counted.select("failures", "n", F.explode(each).alias("r")).groupBy(F.col("r.rule").alias("rule"))
            .agg(F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).alias("n_failed"),
                 F.coalesce(F.sum(F.when(F.col("failures") == F.col("r.bit"), F.col("n"))), F.lit(0)).alias("n_only")))
