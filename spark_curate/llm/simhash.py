"""Near-duplicate documents by SimHash fingerprints, linked through multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_curate.llm.batches import stored, with_batch_columns
from spark_curate.llm.components import component_roots

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
SEED = 42
HALF_BITS = 32

#: Fingerprints of one table entry that are compared in one task; larger entries are dealt out in tiles.
TILE = 4096

#: Copies of one fingerprint are told its component in this many groups, so that no task gathers them all.
GROUPS = 32


def fingerprint(text: str | None, shingle: int) -> int:
    """The bits set in more than half of the hashes of the text's shingles, as a signed 64-bit number."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    n = min(shingle, len(words))
    joined = b" ".join(words)
    starts = list(accumulate((len(w) + 1 for w in words), initial=0))
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b - 1], SEED) for a, b in zip(starts, starts[n:])], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def add_fingerprints(docs: DataFrame, shingle: int, text: str = "text") -> DataFrame:
    """Add ``fingerprint`` of every whole text; texts without words have 0."""
    return with_batch_columns(docs, [text], "fingerprint long", lambda texts: [[fingerprint(t, shingle) for t in texts]])


def hexadecimal(prints: Column) -> Column:
    return F.lpad(F.lower(F.hex(prints)), 16, "0")


def _ball(radius: int) -> list[int]:
    """All 32-bit numbers with at most ``radius`` bits set."""
    return [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(HALF_BITS), r)]


def table_entries(prints: DataFrame, distance: int) -> DataFrame:
    """(entry, fingerprint): each half of a fingerprint under every number near it.

    Of two fingerprints that differ in at most ``distance`` bits, one half differs in at most half
    as many. Both sides list the numbers within half of that, so they meet in between.
    """
    ball = F.array(*[F.lit(m).cast("long") for m in _ball((distance // 2 + 1) // 2)])
    high = F.shiftrightunsigned("fingerprint", HALF_BITS)
    low = F.col("fingerprint").bitwiseAND((1 << HALF_BITS) - 1)
    near = F.concat(F.transform(ball, lambda m: high.bitwiseXOR(m)),
                    F.transform(ball, lambda m: low.bitwiseXOR(m).bitwiseOR(1 << HALF_BITS)))
    return prints.select(F.explode(near).alias("entry"), "fingerprint")


def linked_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints at most ``distance`` bits apart, enough to connect all such.

    Entries with one fingerprint are dropped by their counts. The members of a large entry are split
    into parts and every two parts meet in one task, so no task gathers a whole entry. A task
    returns links that connect its members, not all their pairs.
    """
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # a small file of fingerprints has many entries, so it is dealt to all tasks first
    entries = table_entries(prints.repartition(tasks, "fingerprint"), distance)
    shared = entries.groupBy("entry").agg(F.count("*").alias("members")).where("members > 1")
    parts = F.ceil(F.col("members") / TILE).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
    others = F.sequence(F.lit(0), F.col("parts") - 1)
    # Spark takes the entries for as small as their fingerprints and would send them all to the driver to broadcast them
    dealt = (entries.hint("merge").join(shared, "entry").select("entry", "fingerprint", parts.alias("parts"), own.alias("part"))
             .select("entry", "fingerprint", "part", F.explode(others).alias("other"))
             .select("entry", "fingerprint", F.least("part", "other").alias("row"), F.greatest("part", "other").alias("column")))
    tiles = dealt.repartition("entry", "row", "column").sortWithinPartitions("entry", "row", "column")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None  # the last tile may go on in the next batch
        for batch in batches:
            table = np.stack([batch.column(i).to_numpy() for i in range(4)])
            table = table if rest is None else np.concatenate([rest, table], axis=1)
            cuts = np.flatnonzero((table[[0, 2, 3], 1:] != table[[0, 2, 3], :-1]).any(axis=0)) + 1
            done = cuts[-1] if len(cuts) else 0
            rest = table[:, done:]
            if done:
                yield _links(table[1, :done], cuts[:-1], distance)
        if rest is not None and rest.size:
            yield _links(rest[1], np.array([], int), distance)

    return tiles.mapInArrow(compare, "a long, b long").distinct()


def _links(prints: np.ndarray, cuts: np.ndarray, distance: int) -> pa.RecordBatch:
    """Links that connect the near fingerprints of each tile; ``cuts`` are the tiles' borders."""
    starts, ends = np.concatenate([[0], cuts]).astype(int), np.concatenate([cuts, [len(prints)]]).astype(int)
    prints = prints.view(np.uint64)
    pairs = starts[ends - starts == 2]
    near = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= distance]
    found = [np.stack([prints[near], prints[near + 1]])]
    larger = ends - starts > 2
    for start, end in zip(starts[larger], ends[larger]):
        found += _spanning_links(prints[start:end], distance)
    links = np.unique(np.concatenate(found, axis=1), axis=1).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(links[0]), pa.array(links[1])], names=["a", "b"])


def _spanning_links(members: np.ndarray, distance: int) -> list[np.ndarray]:
    """From each member to those near it that no other has reached: every member is linked once at most."""
    links, waiting, open_ = [], [], members
    while len(open_) or waiting:
        if waiting:
            at = waiting.pop()
        else:
            at, open_ = open_[0], open_[1:]
        near = np.bitwise_count(open_ ^ at) <= distance
        if near.any():
            reached = open_[near]
            links.append(np.stack([np.full(len(reached), at), reached]))
            waiting.extend(reached)
            open_ = open_[~near]
        if not len(open_):
            break
    return links


def near_duplicates(docs: DataFrame, shingle: int, distance: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    Documents whose fingerprints differ in at most ``distance`` bits are linked, and
    ``component_id`` is the smallest id that can be reached over links. Copies share a fingerprint
    and are linked through it at once, however many they are. Texts without words share the
    fingerprint 0, repeated rows stay, and null ids never name a component unless it has no other.
    """
    printed = add_fingerprints(docs.select(doc_id, text), shingle, text).select(
        doc_id, "fingerprint", F.pmod(F.monotonically_increasing_id(), F.lit(GROUPS)).cast("int").alias("group"))
    printed = stored(printed, "fingerprints")
    grouped = stored(printed.groupBy("fingerprint", "group").agg(F.min(doc_id).alias("first")), "grouped_fingerprints")
    distinct = stored(grouped.groupBy("fingerprint").agg(F.min("first").alias("first")), "distinct_fingerprints")
    roots = component_roots(linked_fingerprints(distinct.select("fingerprint"), distance))
    # fingerprints grow with the documents; as small as their files are, they are never sent to the driver to be broadcast
    rooted = distinct.hint("merge").join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    components = rooted.hint("merge").join(named, "root").select("fingerprint", "component_id")
    told = grouped.select("fingerprint", "group").hint("merge").join(components, "fingerprint")
    return printed.hint("merge").join(told, ["fingerprint", "group"]).select(doc_id, "fingerprint", "component_id")
