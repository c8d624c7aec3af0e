"""Repeated passages: bytes covered by a long string that also starts somewhere else.

Two equal strings of ``length`` bytes have the same least hash among their inner strings of half
that length. So the starts of every text are cut into pieces, runs of starts with one such hash,
and only pieces with equal hashes are compared. Pieces that are equal as a whole repeat entirely.
The few others, where a repeated passage begins or ends, are compared by suffix arrays. Where very many
texts share a passage, the pieces at its ends are first cut again by longer inner strings, so that
only the few starts nearest to the passage stay together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_curate.llm.batches import small_batches, stored, with_batch_columns

#: Bytes of text that are hashed at once, to bound memory.
SLAB = 1 << 20

#: Pieces with one hash that are sorted in one task. Larger groups are cut finer; what is still larger is dealt out and joined by digests.
GROUP = 1000

_random = np.random.default_rng(7)
BYTE_VALUES = _random.integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class Hashes:
    """Hashes of any string within ``data``, each from two sums over its bytes."""

    def __init__(self, data: np.ndarray):
        self.inverse = _powers(INVERSE, len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * _powers(BASE, len(data)), out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def of_length(self, n: int) -> np.ndarray:
        return _mixed((self.sums[n:] - self.sums[:-n]) * self.inverse[:len(self.sums) - n])


def _window_least(values: np.ndarray, n: int) -> np.ndarray:
    """The least of every ``n`` neighbouring values, from windows that double."""
    least, size = values, 1
    while 2 * size <= n:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    return np.minimum(least[:len(values) - n + 1], least[n - size:]) if n > size else least


def cut_pieces(texts: list[bytes], length: int, inner: int) -> Iterator[tuple[int, np.ndarray]]:
    """(text number, rows of first start, last start, key, digest, folds) for every text with pieces.

    The key is the least hash of the strings of ``inner`` bytes within a string of ``length``. A piece folds if it may hold one string twice, as periodic text does.
    """
    at = 0
    while at < len(texts):
        upto, size = at, 0
        while upto < len(texts) and (upto == at or size + len(texts[upto]) <= SLAB):
            size += len(texts[upto])
            upto += 1
        if size >= length:
            yield from _slab_pieces(texts[at:upto], at, length, inner)
        at = upto


def _slab_pieces(texts: list[bytes], number: int, length: int, inner: int) -> Iterator[tuple[int, np.ndarray]]:
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    hashes = Hashes(np.frombuffer(b"".join(texts), np.uint8))
    inner_hashes = hashes.of_length(inner)
    keys = _window_least(inner_hashes, length - inner + 1)
    owner = np.repeat(np.arange(len(texts)), sizes)[:len(keys)]
    valid = np.arange(len(keys)) + length <= ends[owner]
    new = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1]) | (valid[1:] != valid[:-1])]))
    last = np.concatenate([new[1:], [len(keys)]]) - 1
    new, last = new[valid[new]], last[valid[new]]
    if not len(new):
        return
    digests = hashes.of(new, last + length)
    begins = (ends - sizes)[owner[new]]
    # where the least hash leaves the window and stays the least, it occurs again in the same piece
    again = np.concatenate([[0], np.cumsum(inner_hashes[:len(keys)] == keys)])
    rows = np.stack([new - begins, last - begins, keys[new].view(np.int64), digests.view(np.int64), again[last] > again[new]])
    cuts = np.flatnonzero(np.diff(owner[new])) + 1
    for part in np.split(np.arange(len(new)), cuts):
        yield number + int(owner[new[part[0]]]), rows[:, part]


def sorted_suffixes(data: np.ndarray, ends: np.ndarray, wanted: np.ndarray, length: int) -> np.ndarray:
    """The ``wanted`` suffixes of joined strings in order, as far as their first ``length`` bytes tell.

    ``ends`` are the places of the strings' end marks, which sort before all bytes. Only suffixes
    smaller than their successor are sorted directly. Every other suffix follows from its
    successor's place: one scan over the buckets of first bytes, in order, puts it in its own.
    """
    n = len(data)
    is_end = np.zeros(n, bool)
    is_end[ends] = True
    following = np.append(data[1:], 0).astype(np.int16)
    following[is_end[np.minimum(np.arange(1, n + 1), n - 1)]] = -1
    change = np.flatnonzero((data != following) | is_end)  # a run of one byte takes after its end
    at_change = change[np.searchsorted(change, np.arange(n))]
    smaller = (data < following)[at_change] & ~is_end
    seeds = np.flatnonzero(smaller | is_end)
    depth = np.zeros(n + 1, np.int64)  # a wanted suffix needs all its successors up to the next seed
    np.add.at(depth, wanted, 1)
    np.add.at(depth, seeds[np.searchsorted(seeds, wanted)] + 1, -1)
    used = np.cumsum(depth[:-1]) > 0

    text, starts = data.tobytes(), seeds[used[seeds] & ~is_end[seeds]]
    stop = ends[np.searchsorted(ends, starts)]
    slices = [text[a:b] for a, b in zip(starts.tolist(), np.minimum(starts + length, stop).tolist())]
    direct = starts[sorted(range(len(slices)), key=slices.__getitem__)]
    firsts = data[direct]

    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = []

    def place_before(suffixes: np.ndarray, bucket: int) -> np.ndarray:
        """Put the larger predecessors into their buckets; return those of this very bucket."""
        before = suffixes[suffixes > 0] - 1
        before = before[used[before] & ~smaller[before] & ~is_end[before]]
        heads = data[before]
        for head in np.unique(heads):
            if head != bucket:
                waiting[head].append(before[heads == head])
        return before[heads == bucket]

    place_before(ends[used[ends]], -1)
    for bucket in range(256):
        while waiting[bucket]:
            layer = np.concatenate(waiting[bucket])
            order.append(layer)
            same = place_before(layer, bucket)
            waiting[bucket] = [same] if len(same) else []
        own = direct[np.searchsorted(firsts, bucket):np.searchsorted(firsts, bucket, "right")]
        if len(own):
            order.append(own)
            place_before(own, bucket)
    result = np.concatenate(order) if order else np.array([], int)
    is_wanted = np.zeros(n, bool)
    is_wanted[wanted] = True
    return result[is_wanted[result]]


def repeated_starts(pieces: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each start of ``length`` bytes in the pieces: its place, whether it repeats, whether it is the first such.

    Places count through the pieces, each followed by one end mark.
    """
    data = np.frombuffer(b"\0".join([*pieces, b""]), np.uint8)
    sizes = np.array([len(p) + 1 for p in pieces])
    ends = np.cumsum(sizes) - 1
    wanted = np.concatenate([np.arange(e + 1 - s, e - length + 1) for s, e in zip(sizes, ends)])
    order, text = sorted_suffixes(data, ends, wanted, length), data.tobytes()
    at = order.tolist()
    like_last = np.array([False] + [text[a:a + length] == text[b:b + length] for a, b in zip(at, at[1:])] + [False])[:len(at) + 1]
    return order, like_last[:-1] | like_last[1:], ~like_last[:-1]


def _runs(places: np.ndarray) -> list[tuple[int, int]]:
    """First and last of every run of neighbouring places."""
    places = np.sort(places)
    cuts = np.flatnonzero(np.diff(places) > 1)
    return list(zip(places[np.append(0, cuts + 1)].tolist(), places[np.append(cuts, len(places) - 1)].tolist())) if len(places) else []


TEXT_KEY = ["text_key", "text_key_2"]
PLACE = "text_key long, text_key_2 long, first int, last int"


def with_text_key(docs: DataFrame, text: str) -> DataFrame:
    """Two hashes that stand for the text; copies share them and so share their result."""
    return docs.withColumns({"text_key": F.xxhash64(text), "text_key_2": F.xxhash64(F.lit("again"), text)})


def text_pieces(docs: DataFrame, length: int, text: str) -> DataFrame:
    """All pieces of all texts, as places with a ``key`` (equal for equal strings) and a ``digest`` of the piece."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = [(t or "").encode() for t in batch.column(0).to_pylist()]
            keys = np.stack([batch.column(i).to_numpy() for i in (1, 2)])
            found = list(cut_pieces(texts, length, length // 2))
            if found:
                rows = np.concatenate([r for _, r in found], axis=1)
                owner = np.repeat([i for i, _ in found], [r.shape[1] for _, r in found])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[0][owner]), pa.array(keys[1][owner]), pa.array(rows[0].astype(np.int32)),
                     pa.array(rows[1].astype(np.int32)), pa.array(rows[2]), pa.array(rows[3]), pa.array(rows[4].astype(bool))],
                    names=[*TEXT_KEY, "first", "last", "key", "digest", "folds"])

    return docs.select(text, *TEXT_KEY).mapInArrow(cut, f"{PLACE}, key long, digest long, folds boolean")


def _cut_finer(pieces: DataFrame, length: int) -> DataFrame:
    """The pieces with their bytes; those of a ``large`` group are cut again by inner strings of nearly full length."""
    columns = [*TEXT_KEY, "first", "last", "key", "digest", "folds", "bytes"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            small = batch.filter(pc.invert(batch.column("large")))
            yield pa.RecordBatch.from_arrays([small.column(n) for n in columns], names=columns)
            large = batch.filter(batch.column("large")).select([*TEXT_KEY, "first", "bytes"]).to_pylist()
            rows = []
            for i, found in cut_pieces([r["bytes"] for r in large], length, length - length // 16):
                r = large[i]
                rows += [(r["text_key"], r["text_key_2"], r["first"] + first, r["first"] + last, key, digest, bool(folds), r["bytes"][first:last + length])
                         for first, last, key, digest, folds in found.T.tolist()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, batch.schema.field(n).type) for c, n in zip(zip(*rows), columns)], names=columns)

    return pieces.mapInArrow(cut, f"{PLACE}, key long, digest long, folds boolean, bytes binary")


def _compared(pieces: DataFrame, length: int) -> DataFrame:
    """Repeated starts in pieces (place, key, part, parts, bytes) of one group, and digests where a group was dealt out."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if len(group) >= GROUP and (row["key"], row["part"]) != (group[-1]["key"], group[-1]["part"]):
                    yield _compare_group(group, length)
                    group = []
                group.append(row)
        if group:
            yield _compare_group(group, length)

    return pieces.repartition("key", "part").sortWithinPartitions("key", "part").mapInArrow(compare, f"{PLACE}, digest long")


def _compare_group(group: list[dict], length: int) -> pa.RecordBatch:
    order, repeats, is_first = repeated_starts([r["bytes"] for r in group], length)
    begins = np.cumsum([0] + [len(r["bytes"]) + 1 for r in group])
    rows = []
    owner = np.searchsorted(begins, order, "right") - 1
    by_owner = np.argsort(owner, kind="stable")
    bounds = np.searchsorted(owner[by_owner], np.arange(len(group) + 1))
    for i, r in enumerate(group):
        own = by_owner[bounds[i]:bounds[i + 1]]
        places = order[own] - begins[i]
        at = (r["text_key"], r["text_key_2"])
        rows += [(*at, r["first"] + a, r["first"] + b, None) for a, b in _runs(places[repeats[own]])]
        if r["parts"] > 1:  # the same string may be in another part
            rows += [(*at, r["first"] + p, r["first"] + p, int.from_bytes(
                hashlib.blake2b(r["bytes"][p:p + length], digest_size=8).digest(), "little", signed=True))
                for p in places[is_first[own]].tolist()]
    columns = list(zip(*rows)) or [[]] * 5
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=[*TEXT_KEY, "first", "last", "digest"])


def _by_key(pieces: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Places of all pieces that repeat as a whole, and one of each distinct piece that must be compared with ``members`` of its key."""
    distinct = stored(pieces.groupBy("key", "digest").agg(
        F.count("*").alias("times"), F.bool_or("folds").alias("folds"), F.min(F.struct(*TEXT_KEY, "first", "last")).alias("place")), "distinct_pieces")
    whole = pieces.join(distinct.where("times > 1").select("key", "digest"), ["key", "digest"]).select(*TEXT_KEY, "first", "last")
    groups = (distinct.groupBy("key").agg(F.count("*").alias("members"), F.bool_or("folds").alias("any_folds"))
              .where("members > 1 or any_folds").drop("any_folds"))
    return whole, distinct.join(groups, "key").select("place.*", "key", "digest", "folds", "members")


def repeated_places(docs: DataFrame, length: int, text: str) -> DataFrame:
    """Places (text key, first and last start) of all strings of ``length`` bytes that start twice or more."""
    whole, compare = _by_key(stored(text_pieces(docs, length, text), "pieces"))
    wanted = compare.groupBy(*TEXT_KEY).agg(F.collect_list(F.struct(
        "first", "last", "key", "digest", "folds", (F.col("members") > GROUP).alias("large"))).alias("wanted"))
    cut = (docs.select(text, *TEXT_KEY).dropDuplicates(TEXT_KEY).join(wanted, TEXT_KEY)
           .select(*TEXT_KEY, F.encode(text, "UTF-8").alias("_bytes"), F.explode("wanted").alias("w"))
           .select(*TEXT_KEY, "w.*", F.substr("_bytes", F.col("w.first") + 1, F.col("w.last") - F.col("w.first") + length).alias("bytes")))
    finer = stored(_cut_finer(cut, length), "finer_pieces")
    finer_whole, compare = _by_key(finer)
    parts = F.ceil(F.col("members") / GROUP).cast("int")
    dealt_out = (finer.drop("folds").join(compare.drop("folds"), [*TEXT_KEY, "first", "last", "key", "digest"])
                 .withColumns({"parts": parts, "part": F.pmod("digest", parts).cast("int")}).drop("members"))
    compared = stored(_compared(dealt_out, length), "compared_pieces")
    dealt = compared.where("digest is not null")
    again = dealt.groupBy("digest").agg(F.count("*").alias("times")).where("times > 1")
    return (whole.union(finer_whole).union(compared.where("digest is null").drop("digest"))
            .union(dealt.join(again, "digest").select(*TEXT_KEY, "first", "last")))


def covered(places: list[dict] | None, length: int) -> list[dict]:
    """Merged runs of bytes that the strings at these places cover."""
    runs: list[dict] = []
    for place in sorted(places or [], key=lambda p: p["first"]):
        end = place["last"] + length
        if runs and place["first"] <= runs[-1]["end"]:
            runs[-1]["end"] = max(runs[-1]["end"], end)
        else:
            runs.append({"kind": "bytes", "start": place["first"], "end": end})
    return runs


def _kept(text: str | None, runs: list[dict]) -> bytes:
    data = (text or "").encode()
    edges = [0, *(e for r in runs for e in (r["start"], r["end"])), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))


def remove_repeated_passages(docs: DataFrame, length: int = 400, text: str = "text") -> DataFrame:
    """Add ``removed``, the runs of bytes cut from each text, and ``kept``, the bytes that stay.

    A byte goes if it lies in a string of ``length`` bytes that also starts anywhere else in the
    table, in the same text included; all occurrences go. Texts are judged as they came. ``kept``
    is binary, as a cut may fall within a character. Null and empty texts keep nothing.
    """
    keyed = with_text_key(docs, text)
    places = repeated_places(keyed, length, text).groupBy(*TEXT_KEY).agg(
        F.collect_set(F.struct("first", "last")).alias("_places"))

    def remove(texts: list[str | None], places: list[list[dict] | None]) -> list[list]:
        runs = [covered(p, length) for p in places]
        return [runs, [_kept(t, r) for t, r in zip(texts, runs)]]

    return with_batch_columns(keyed.join(places, TEXT_KEY, "left"), [text, "_places"],
                              "removed array<struct<kind string, start int, end int>>, kept binary", remove
                              ).drop("_places", *TEXT_KEY)


def removed_bytes(runs: Column) -> Column:
    return F.aggregate(runs, F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
