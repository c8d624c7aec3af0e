"""Secrets in texts: known forms, and values beside credential words that would be hard to guess."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_curate.llm.batches import with_batch_columns
from spark_curate.llm.common_words import WORDS

VALUE = r"[A-Za-z0-9+/_.=-]+"
#: The known forms in their fixed order, with the group that must have the least length.
FORMS = [
    ("assign", re.compile(rf"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?({VALUE})"""), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
]
#: Marks each byte that a lower-case hexadecimal digit has, to find long runs with one search.
HEX_MARKS = bytes(120 if chr(b) in "0123456789abcdef" else 32 for b in range(256))
HEX_RUN = b"x" * 24
ASSIGNED = (b"password", b"passwd", b"secret", b"token", b"api_key", b"apikey")

#: A name that something is given to, then the words in it that announce a credential, then the value.
NAME = re.compile(r"""(?<![A-Za-z0-9_-])([A-Za-z0-9_-]++)["']?\x20*+[:=]\x20*+""")
CONTEXT = re.compile(
    r"(?ai:pwd|pass(?:word|wd|phrase|code)?(?![a-z])|credential|auth(?!or(?!i[sz]))|bearer|(?:private|access|signing|api)[_-]?key|client[_-]?id|"
    r"secret(?!ary|ari)|token)")
#: Names that tell something about a credential, such as token_type.
ABOUT = re.compile(r"(?ai:[_-](?:type|count|length|limit|size|ur[il]|name|path|file|format|field|ttl|expir[a-z]*|at))\Z")
#: Values that are no credentials: addresses without a password in them, and code that looks one up.
ELSEWHERE = re.compile(r"(?a:[A-Za-z][A-Za-z0-9+.-]*://[^@]*\Z|[A-Za-z_]\w*(?:\.\w+)*[(\[])")
GIVEN = re.compile(r""""([^"\s]+)"|'([^'\s]+)'|([^\s"',;]+)""")
CONTEXT_WORDS = (b"pwd", b"pass", b"credential", b"auth", b"bearer", b"key", b"client", b"secret", b"token")

#: Words that people build passwords from, in the order in which they are guessed; other common words come after them.
COMMON_WORDS = (
    "password pass admin welcome letmein login user test guest root master secret dragon monkey shadow sunshine "
    "princess football baseball iloveyou love hello summer winter spring autumn monday friday january december "
    "changeme default example sample demo token key value none null true false your here insert placeholder "
    "the and for you service server system access account data public private company office home").split()
KEYBOARD = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
#: Decades of guesses for a letter and for any other character.
LETTER, CHARACTER = math.log10(26), 1.0
DATE = re.compile(r"(?:19|20)\d\d(?:[-/._]?(?:0[1-9]|1[0-2])(?:[-/._]?(?:0[1-9]|[12]\d|3[01])(?P<time>T\d\d:?\d\d(?::?\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d:?\d\d)?)?)?)?|(?:0[1-9]|[12]\d|3[01])[-/._]?(?:0[1-9]|1[0-2])[-/._]?(?:19|20)\d\d")


@lru_cache(1)
def _word_costs() -> dict[str, float]:
    return {word: math.log10(i + 2) for i, word in enumerate(dict.fromkeys(COMMON_WORDS + WORDS))}


@lru_cache(1)
def _neighbours() -> set[str]:
    """Pairs of keys that lie side by side, in both directions."""
    pairs = [row[i:i + 2] for row in KEYBOARD for i in range(len(row) - 1)]
    return {p for pair in pairs for p in (pair, pair[::-1])}


def guess_cost(value: str) -> float:
    """The decimal logarithm of the guesses that the cheapest way to build ``value`` takes.

    The value is cut into common words, dates, repeats of one character, walks over
    neighbouring keys and characters guessed one by one. ``best[i]`` is the least cost of the
    first ``i`` characters. Every span has a bounded number of candidates, so time is linear.
    """
    words, near, low = _word_costs(), _neighbours(), value.lower()
    longest = max(map(len, words))
    best = [0.0] + [math.inf] * len(value)
    run = walk = 0  # where the repeat and the key walk that hold the current character began
    dates = {m.end(): (m.start(), math.log10(366 * 120 * (86400 if m["time"] else 1))) for m in DATE.finditer(value)}
    for end in range(1, len(value) + 1):
        i = end - 1
        if i and value[i] != value[i - 1]:
            run = i
        if i and low[i - 1:end] not in near:
            walk = i
        options = [best[i] + (LETTER if value[i].isalpha() else CHARACTER)]
        if end - run >= 3:
            options.append(best[run] + math.log10(95 * (end - run)))
        if end - walk >= 3:
            options.append(best[walk] + math.log10(47 * 2 * (end - walk)))
        if end in dates:
            start, cost = dates[end]
            options.append(best[start] + cost)
        for start in range(max(0, end - longest), end - 2):
            if (cost := words.get(low[start:end])) is not None:
                capitals = 0.0 if value[start:end].islower() else math.log10(2 + end - start)
                options.append(best[start] + cost + capitals)
        best[end] = min(options)
    return best[-1]


def credential_values(text: str) -> Iterator[tuple[int, int]]:
    """Where the values stand that are given to names with a credential word, as in ``DB_PWD=``; none overlap."""
    at = 0
    for name in NAME.finditer(text):
        if name.start() >= at and CONTEXT.search(name[1]) and (value := GIVEN.match(text, name.end())):
            at = value.end()
            if not ABOUT.search(name[1]) and not ELSEWHERE.match(value[value.lastindex]):
                yield value.span(value.lastindex)


def find_secrets(text: str | None, least_cost: float = 10.0) -> list[dict]:
    """Spans (kind, start, end) in code points, by start and then by kind.

    The known forms come first. A value beside a credential word is added as ``guess`` if it takes
    at least ``10 ** least_cost`` guesses, unless one span of a known form covers all of it.
    """
    text = text or ""
    low = text.encode().lower()
    found = []
    for order, (kind, form, group, least) in enumerate(FORMS):
        if kind == "assign" and not any(w in low for w in ASSIGNED) or kind == "access" and b"akia" not in low:
            continue
        if kind == "hex" and HEX_RUN not in low.translate(HEX_MARKS):
            continue
        found += [(m.start(), order, kind, m.end()) for m in form.finditer(text) if len(m[group]) >= least]
    if any(w in low for w in CONTEXT_WORDS):
        known = [(start, end) for start, _, _, end in found]
        for start, end in credential_values(text):
            if not any(a <= start and end <= b for a, b in known) and guess_cost(text[start:end]) >= least_cost:
                found.append((start, len(FORMS), "guess", end))
    return [{"kind": kind, "start": start, "end": end} for start, _, kind, end in sorted(found)]


SPANS = "array<struct<kind string, start int, end int>>"


def scan_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``secrets``, the spans of every whole text; null and empty texts have none."""
    return with_batch_columns(docs, [text], f"secrets {SPANS}", lambda texts: [[find_secrets(t) for t in texts]])


def written_spans(spans: Column) -> Column:
    """The spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: str | None, spans: list[dict] | None, mark: str = "[secret]") -> str | None:
    """``text`` with every span, or run of overlapping spans, replaced by ``mark``."""
    if not spans:
        return text
    parts, at = [], 0
    for span in sorted(spans, key=lambda s: s["start"]):
        if span["start"] >= at:
            parts += [text[at:span["start"]], mark]
        at = max(at, span["end"])
    return "".join(parts) + text[at:]


def redact_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the secrets of every text; needs the column ``secrets``."""
    cleaned = with_batch_columns(docs, [text, "secrets"], "_clean string",
                                 lambda texts, spans: [[redact(t, s) for t, s in zip(texts, spans)]])
    return cleaned.withColumn(text, F.col("_clean")).drop("_clean")
