import random

from corpus_pipeline import one_of_each


def test_null_and_repeated_ids_keep_their_distinct_texts(spark):
    rng = random.Random(3)
    a, b, c, d, e = (" ".join(f"word{rng.randrange(10_000)}" for _ in range(60)) for _ in range(5))  # made up for the test
    rows = [(None, a), (None, b), (1, c), (1, d), (1, d), (2, e), (3, e), (None, e), (None, b)]
    docs = spark.createDataFrame([(i, t, "en", "x", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = [(r["doc_id"], r["text"]) for r in one_of_each(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(None, a), (None, b), (1, c), (1, d), (2, e)], key=str)
