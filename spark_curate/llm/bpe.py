"""Byte-pair encoding and decoding of whole texts with a given vocabulary.

The encoder finds, for each place of a word, the longest token that starts there (an Aho-Corasick
search), and steps through the word token by token. Two neighbouring tokens are accepted only if
merging by rank would have left exactly this border between them; otherwise it tries the next
shorter token, and steps back when there is none. This gives the merges' own result in time that is
linear in the word. Decoding copies byte ranges from one table of all tokens.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from itertools import pairwise
from struct import pack

import ahocorasick
import numpy as np
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame

from spark_curate.llm.batches import with_batch_columns

#: How byte-level vocabularies cut a text into words before merging.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

#: Coarser pieces, each of which holds whole words: a run without white space and the space before it,
#: or white space. They are quick to find, and most of them have been encoded before.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECES = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")

#: Pieces whose tokens are remembered by each Python worker, and the longest such piece.
CACHED_PIECES, CACHED_LENGTH = 100_000, 64


def byte_letters() -> dict[str, int]:
    """The printable letter by which such vocabularies write each byte: itself, or the next free one from 256."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenTable:
    """The bytes of all tokens, one after the other; ``source`` is the JSON text of a tokenizers file."""

    def __init__(self, source: str):
        data, letters = json.loads(source), byte_letters()
        self.as_bytes = lambda token: bytes(letters[c] for c in token)
        self.merges = data["model"]["merges"]
        self.added = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.ids = {self.as_bytes(token): i for token, i in data["model"]["vocab"].items() if token not in self.added}
        by_id = {i: token for token, i in self.ids.items()} | {i: text.encode() for text, i in self.added.items()}
        tokens = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
        self.size = [len(t) for t in tokens]
        self.offsets = np.concatenate([[0], np.cumsum(self.size)])
        self.table = np.frombuffer(b"".join(tokens), np.uint8)

    def decode(self, packed: bytes) -> str:
        ids = np.frombuffer(packed, "<u4").astype(np.int64)
        starts, sizes = self.offsets[ids], self.offsets[ids + 1] - self.offsets[ids]
        before = np.cumsum(sizes) - sizes
        return self.table[np.repeat(starts - before, sizes) + np.arange(sizes.sum())].tobytes().decode("utf-8", "replace")


class BytePairs(TokenTable):
    """A vocabulary ready to encode."""

    def __init__(self, source: str):
        super().__init__(source)
        ids = self.ids
        self.rank, self.parts, self.made = {}, {}, {}
        for rank, merge in enumerate(self.merges):
            left, right = (self.as_bytes(x) for x in (merge if isinstance(merge, list) else merge.split(" ")))
            pair, whole = (ids[left], ids[right]), ids[left + right]
            self.rank.setdefault(pair, rank)
            self.parts.setdefault(whole, pair)
            self.made.setdefault(whole, rank)

        self.search = ahocorasick.Automaton()
        self.shorter = {}
        for token, i in ids.items():
            self.search.add_word(token.decode("latin-1"), i)
            self.shorter[i] = next((ids[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in ids), None)
        self.search.make_automaton()
        self.reach = max(map(len, ids))
        self.fits = lru_cache(1 << 17)(self._fits)
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        del self.merges, self.ids

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that stood at one edge of ``token`` while it was merged, with the rank that ended each."""
        edge = [(token, float("inf"))]
        while token in self.parts:
            ended = self.made[token]
            token = self.parts[token][side]
            edge.append((token, ended))
        return edge

    def _fits(self, left: int, right: int) -> bool:
        """Whether merging by rank leaves a border between these tokens: no pair across it merged first.

        Of equal ranks the leftmost is merged first.
        """
        for a, a_ends in self._edge(left, 1):
            for b, b_ends in self._edge(right, 0):
                rank = self.rank.get((a, b))
                if rank is not None and rank < a_ends and rank <= b_ends:
                    return False
        return True

    def encode_word(self, word: str) -> list[int]:
        data = word if word.isascii() else word.encode().decode("latin-1")
        longest, fits, shorter, size = self.search.iter_long, self.fits, self.shorter, self.size
        tokens: list[int] = []
        ahead = longest(data)  # the longest tokens one after the other, right for most words
        dead, at, last, token = None, 0, None, next(ahead)[1]
        while True:
            while token is not None and (last is not None and not fits(last, token) or dead and at + size[token] in dead):
                token, ahead = shorter[token], None
            if token is None:  # nothing fits behind the last token here
                dead = dead or set()
                dead.add(at)
                token = tokens.pop()
                at -= size[token]
                last, token = tokens[-1] if tokens else None, shorter[token]
                continue
            tokens.append(token)
            at += size[token]
            if at == len(data):
                return tokens
            if ahead is None:  # look no further than a token may reach, as a search takes time for all it is given
                ahead = longest(data[at:at + self.reach])
                last, token = token, next(ahead)[1]
                ahead = ahead if at + self.reach >= len(data) else None
            else:
                last, token = token, next(ahead)[1]

    def _packed(self, piece: str) -> bytes:
        """The ids of a piece that was not met lately."""
        found = self.older.get(piece)
        if found is None:
            words = [piece] if piece[1:].isalpha() and (piece[0] == " " or piece[0].isalpha()) else WORDS.findall(piece)
            ids = [i for word in words for i in self.encode_word(word)]
            found = pack(f"<{len(ids)}I", *ids)
        if len(piece) <= CACHED_LENGTH:
            if len(self.recent) >= CACHED_PIECES:  # pieces that are not met again are forgotten
                self.recent, self.older = {}, self.recent
            self.recent[piece] = found
        return found

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        for mark, i in self.added.items():
            if mark in text:
                return np.array([i], "<u4").tobytes().join(self.encode(part) for part in text.split(mark))
        return b"".join([self.recent.get(piece) or self._packed(piece) for piece in PIECES.findall(text)])


@lru_cache(1)  # by content, so that one vocabulary is held once however many jobs a worker serves
def _loaded(kind: type[TokenTable], source: str) -> TokenTable:
    return kind(source)


def _shared(df: DataFrame, vocabulary_file: str) -> Broadcast:
    """The vocabulary, read once and sent to the executors; its size does not depend on the data."""
    with open(vocabulary_file, encoding="utf-8") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def encode_texts(df: DataFrame, vocabulary_file: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` (binary, little-endian unsigned 32-bit) and ``n_tokens`` of each whole text.

    The ids are those that the vocabulary's own library gives without special tokens around the
    text. Null and empty texts have no tokens.
    """
    source = _shared(df, vocabulary_file)

    def encode(texts: list[str | None]) -> list[list]:
        pairs = _loaded(BytePairs, source.value)
        ids = [pairs.encode(t or "") for t in texts]
        return [ids, [len(i) // 4 for i in ids]]

    return with_batch_columns(df, [text], "token_ids binary, n_tokens long", encode)


def decode_tokens(df: DataFrame, vocabulary_file: str, tokens: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the text of each row's token ids; null ids give an empty text."""
    source = _shared(df, vocabulary_file)
    return with_batch_columns(
        df, [tokens], "decoded string", lambda ids: [[_loaded(TokenTable, source.value).decode(i or b"") for i in ids]])
