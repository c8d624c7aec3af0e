"""Benchmark passages in training documents, found with a suffix automaton of the test items."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_curate.llm.batches import stored, with_batch_columns

#: Lower-cases A-Z and turns every other ASCII character that is no letter or digit into a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

#: Item words held by one automaton; more items are searched in further passes over the documents.
WORDS_PER_PASS = 200_000


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


class ItemAutomaton:
    """All word sequences within the items, as a generalised suffix automaton.

    State 0 is the empty sequence. ``steps`` has each state's next words, ``link`` the state of the
    longest shorter suffix that occurs in more places, ``longest`` the length of a state's longest
    sequence.
    """

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.steps, self.link, self.longest = [{}], [-1], [0]
        items = [(name, words) for name, words in items if words]
        for _, words in items:
            at = 0
            for word in words:
                at = self._extend(at, word)
        self.items: list[list[str]] = [[] for _ in self.steps]  # items that hold a state's sequences
        self.whole: list[list[tuple[int, str]]] = [[] for _ in self.steps]  # items that are one short window
        for name, words in items:
            at, seen = 0, set()
            for word in words:
                at = up = self.steps[at][word]
                while up > 0 and up not in seen:
                    seen.add(up)
                    self.items[up].append(name)
                    up = self.link[up]
            if len(words) < window:
                self.whole[at].append((len(words), name))
        self.short = [False] * len(self.steps)  # whether a short item ends in a state or in its suffixes
        for state in sorted(range(1, len(self.steps)), key=self.longest.__getitem__):
            self.short[state] = bool(self.whole[state]) or self.short[self.link[state]]

    def _add(self, steps: dict, link: int, longest: int) -> int:
        self.steps.append(steps)
        self.link.append(link)
        self.longest.append(longest)
        return len(self.steps) - 1

    def _split(self, parent: int, word: bytes) -> int:
        """The state of exactly ``parent``'s longest sequence and ``word``, cut off its state if need be."""
        to = self.steps[parent][word]
        if self.longest[to] == self.longest[parent] + 1:
            return to
        copy = self._add(dict(self.steps[to]), self.link[to], self.longest[parent] + 1)
        self.link[to] = copy
        while parent >= 0 and self.steps[parent].get(word) == to:
            self.steps[parent][word] = copy
            parent = self.link[parent]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.steps[last]:  # another item had this sequence
            return self._split(last, word)
        new = self._add({}, 0, self.longest[last] + 1)
        while last >= 0 and word not in self.steps[last]:
            self.steps[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def hits(self, words: list[bytes]) -> Iterator[tuple[int, int, list[str]]]:
        """(first word, word after the last, items) for each place where a window ends."""
        steps, link, longest, window, short = self.steps, self.link, self.longest, self.window, self.short
        at = length = 0
        for i, word in enumerate(words):
            if word not in steps[at]:
                while at and word not in steps[at]:
                    at = link[at]
                length = longest[at]
                if word not in steps[at]:
                    continue
            at, length = steps[at][word], length + 1
            if length >= window:
                state = at
                while longest[link[state]] >= window:
                    state = link[state]
                yield i + 1 - window, i + 1, self.items[state]
            if short[at]:
                state = at
                while state > 0:
                    for n, name in self.whole[state]:
                        if n <= length:
                            yield i + 1 - n, i + 1, [name]
                    state = link[state]


def _search(automaton: ItemAutomaton, text: str | None) -> tuple[int, list[dict], list[str]]:
    """Words, merged runs of hit words and the items found in one text."""
    words = words_of(text)
    runs: list[list[int]] = []
    names: set[str] = set()
    for start, end, items in automaton.hits(words):
        while runs and start <= runs[-1][1]:
            start = min(start, runs.pop()[0])
        runs.append([start, end])
        names.update(items)
    return len(words), [{"kind": "words", "start": a, "end": b} for a, b in runs], sorted(names)


def _item_blocks(items: DataFrame, item: str, text: str) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The items in blocks of bounded size, one at a time."""
    block, size = [], 0
    for row in items.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text")).toLocalIterator():
        words = words_of(row["text"])
        if block and size + len(words) > WORDS_PER_PASS:
            yield block
            block, size = [], 0
        block.append((row["item"] or "", words))
        size += len(words)
    yield block


def find_benchmark_text(docs: DataFrame, items: DataFrame, window: int = 10, item: str = "item_id", text: str = "text") -> DataFrame:
    """Add ``n_words``, ``hits`` (runs of word numbers) and ``items`` (sorted ids, joined by commas).

    A document word is hit if it lies in ``window`` consecutive words that an item has too; a
    shorter item counts as one window. Items are a stated set of test questions: they are sent to
    the tasks in blocks of at most ``WORDS_PER_PASS`` words (one longer item is its own block). Each
    block is one more pass over the documents, stored before the next, so that a task holds one block
    at a time. Null texts and items have no words, and items without words are never found. Columns
    named ``hits_0``, ``items_0`` and so on, one for each pass, are replaced and dropped.
    """
    found = docs
    context = docs.sparkSession.sparkContext
    passes = 0
    for block in _item_blocks(items, item, text):
        shared = context.broadcast(block)

        def search(texts: list[str | None], shared: Broadcast = shared, built: list[ItemAutomaton] = []) -> list[list]:
            if not built:  # once a task, as each task gets its own copy of this function
                built.append(ItemAutomaton(shared.value, window))
            results = [_search(built[0], t) for t in texts]
            return [[r[0] for r in results], [r[1] for r in results], [",".join(r[2]) for r in results]]

        if passes:
            found = stored(found, "benchmark_hits")
        found = with_batch_columns(found, [text], f"n_words long, hits_{passes} {RUNS}, items_{passes} string", search)
        passes += 1
    parts = range(passes)
    names = F.flatten(F.array(*[F.filter(F.split(f"items_{k}", ","), lambda n: n != "") for k in parts]))
    hits = F.concat(*[F.col(f"hits_{k}") for k in parts])
    made = [f"{c}_{k}" for k in parts for c in ("hits", "items")]
    return (found.withColumns({"hits": merged_runs(hits) if passes > 1 else hits,
                               "items": F.array_join(F.array_sort(F.array_distinct(names)), ",")}).drop(*made))


RUNS = "array<struct<kind string, start int, end int>>"


def merged_runs(runs: Column) -> Column:
    """Sorted runs without overlaps."""
    ordered = F.array_sort(runs)
    last = lambda done: F.element_at(done, -1)

    def add(done: Column, run: Column) -> Column:
        joined = F.struct(run["kind"].alias("kind"), last(done)["start"].alias("start"), F.greatest(last(done)["end"], run["end"]).alias("end"))
        return (F.when(F.size(done) == 0, F.array(run))
                .when(run["start"] <= last(done)["end"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined)))
                .otherwise(F.concat(done, F.array(run))))

    return F.aggregate(ordered, F.array().cast(RUNS), add)


def hit_words(hits: Column) -> Column:
    return F.aggregate(hits, F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])


def without_runs(text: str | None, runs: list[dict] | None) -> str | None:
    """``text`` without the runs of words and what stands between their words."""
    if not runs:
        return text
    places = [m.span() for m in WORD.finditer(text)]
    parts, at = [], 0
    for run in runs:
        parts.append(text[at:places[run["start"]][0]])
        at = places[run["end"] - 1][1]
    return "".join(parts) + text[at:]


def remove_benchmark_text(found: DataFrame, most_covered: float = 0.5, text: str = "text") -> DataFrame:
    """Cut the hit runs out of each text; drop documents with more than ``most_covered`` of their words hit."""
    kept = found.where(hit_words(F.col("hits")) <= most_covered * F.col("n_words"))
    cut = with_batch_columns(kept, [text, "hits"], "_rest string",
                             lambda texts, hits: [[without_runs(t, h) for t, h in zip(texts, hits)]])
    return cut.withColumn(text, F.col("_rest")).drop("_rest")
