"""Small tables for the tests: texts made up here, with odd rows among them."""

import random

LONG = " ".join(f"word{i % 977}x{i}" for i in range(20_000))


def odd_texts() -> list[str | None]:
    """Invented texts: null, empty, white space, repeats, ties, control characters and a very long one."""
    rng = random.Random(5)
    words = ["alpha", "Beta", "gamma,", "delta", "EPSILON", "zeta.", "êta", "θήτα", "iota\n", "kappa\t", "中文", "😀", "#1", "&&"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 120))) for _ in range(60)]
    near = [t.replace("alpha", "alpha alpha", 1) for t in texts[:12]]
    return [None, "", " \n\t ", "a", "\x00\x01", "\x1c \x85  ", "same line\n" * 30, "a" * 3000, LONG, None, "", *texts, *near, *texts[:5], texts[0]]


def documents(spark, texts=None):
    """A documents table whose extra columns bear names that operators add."""
    rows = [(i, t, "x", "y", "z", 1) for i, t in enumerate(odd_texts() if texts is None else texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, kept string, root string, token_ids int").repartition(3)
