from collections import Counter

import pytest

from spark_curate.llm.passages import remove_repeated_passages
from tests.llm.rows import documents, odd_texts


def plain_kept(texts, length):
    data = [(t or "").encode() for t in texts]
    times = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    kept = []
    for d in data:
        gone = set()
        for i in range(len(d) - length + 1):
            if times[d[i:i + length]] > 1:
                gone.update(range(i, i + length))
        kept.append(bytes(b for i, b in enumerate(d) if i not in gone))
    return kept


@pytest.mark.parametrize(("length", "group"), [(400, 1000), (30, 1000), (30, 2)])
def test_kept_bytes_equal_brute_force(spark, monkeypatch, length, group):
    monkeypatch.setattr("spark_curate.llm.passages.GROUP", group)  # small groups are dealt out
    shared = "a passage that many texts hold, long enough to count, and the same in all of them. " * (1 + length // 60)
    texts = [t if t is None else t[:9000] for t in odd_texts()] + [f"{i} before {i}{shared}after {i * i}" for i in range(12)]
    rows = {r["doc_id"]: r for r in remove_repeated_passages(documents(spark, texts), length).collect()}
    expected = plain_kept(texts, length)
    assert [bytes(rows[i]["kept"]) for i in range(len(texts))] == expected
    for i, text in enumerate(texts):
        removed = sum(r["end"] - r["start"] for r in rows[i]["removed"])
        assert removed == len((text or "").encode()) - len(expected[i])


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
