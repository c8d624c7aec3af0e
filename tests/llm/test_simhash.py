import random
import re
from collections import Counter

import xxhash
from pyspark.sql import functions as F

from spark_curate.llm.components import component_roots
from spark_curate.llm.simhash import linked_fingerprints, near_duplicates
from tests.llm.rows import documents, odd_texts


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(ids, prints, distance):
    root = dict.fromkeys(ids)
    for start in sorted(ids):
        if root[start] is None:
            root[start], waiting = start, [start]
            while waiting:
                at = waiting.pop()
                for other in ids:
                    if root[other] is None and (prints[at] ^ prints[other]).bit_count() <= distance:
                        root[other] = start
                        waiting.append(other)
    return root


def test_components_equal_brute_force(spark):
    texts = odd_texts()
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    expected = plain_components(list(prints), prints, 4)
    rows = near_duplicates(documents(spark), shingle=4, distance=4).collect()
    assert {r["doc_id"]: r["fingerprint"] % 2**64 for r in rows} == prints
    assert {r["doc_id"]: r["component_id"] for r in rows} == expected


def test_links_connect_all_near_fingerprints(spark, monkeypatch):
    monkeypatch.setattr("spark_curate.llm.simhash.TILE", 5)  # so that large entries are dealt out
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(6)]
    prints = {c ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(0, 7))}) for c in centres for _ in range(60)}
    table = spark.createDataFrame([(p - 2**64 if p >> 63 else p,) for p in prints], "fingerprint long")
    for distance in (0, 3, 4, 5):
        links = linked_fingerprints(table, distance)
        assert links.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) > distance).count() == 0
        found = Counter(r["root"] for r in component_roots(links).collect())
        sizes = Counter(plain_components(list(prints), {p: p for p in prints}, distance).values())
        assert sorted(n + 1 for n in found.values()) == sorted(n for n in sizes.values() if n > 1)


def test_entries_are_not_sent_to_the_driver(spark):
    links = linked_fingerprints(spark.range(50).select(F.xxhash64("id").alias("fingerprint")), 4)
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components_are_not_sent_to_the_driver(spark):
    plan = near_duplicates(documents(spark), shingle=4, distance=4)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_long_chain_has_one_root(spark):
    chain = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r["root"] for r in component_roots(chain).collect()} == {0}


def test_empty_table(spark):
    assert near_duplicates(documents(spark, []), shingle=4, distance=4).count() == 0
