"""The main text of web pages, by composite text density.

Every element gets the characters per tag of its subtree, lowered by its share of link text. The
element whose children have the largest densities in sum leads to the article: the least density
on the way from it to the body is the threshold that every part of the article reaches. Menus,
comments and the like count for nothing, with all that lies inside them.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from spark_curate.llm.batches import with_batch_columns

#: What stands in a tag. A "<" outside quotes ends it, so that a tag without an end is left after its own text.
INSIDE = r"(?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|textarea|svg)\b{INSIDE}>.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/<>]*+)(?P<attributes>{INSIDE})>|<[!?/][^<>]*+>", re.I | re.S)

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl",
          "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr",
          "html", "li", "main", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th",
          "thead", "tr", "ul"}
#: Elements that never hold article text.
ASIDE_TAGS = {"head", "title", "nav", "header", "footer", "aside", "form", "button", "select", "iframe", "object", "dialog", "menu", "label", "legend"}
#: Words in a class, id or role that mark menus, notices, adverts and comments.
ASIDE_NAMES = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "cookie",
               "cookies", "consent", "contentinfo", "footer", "header", "menu", "nav", "navbar", "navigation", "newsletter",
               "notice", "popup", "promo", "related", "share", "sharing", "sidebar", "social", "sponsor", "sponsored",
               "subscribe", "widget", "disqus", "complementary", "login", "search"}
#: Words that make a name tell of the page's state or of a part of the article, as in has-sidebar and entry-header.
STATE_NAMES = {"no", "not", "has", "with", "without", "enabled", "disabled", "article", "entry", "post", "story"}
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: An end of any of these closes what was left open inside; a new one closes an open one of its kind.
SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
                "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


@dataclass(slots=True)
class Element:
    tag: str
    parent: Element | None
    aside: bool = False
    parts: list = field(default_factory=list)  # texts and elements in page order
    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0
    density: float = 0.0


def is_aside(tag: str, attributes: str) -> bool:
    """Whether the element looks like a menu, form, notice, advert or comment, by its tag or by a name it bears."""
    if tag == "body":  # its names tell of the page's layout
        return False
    names = "".join(f" {a}{b}{c}" for a, b, c in NAMED.findall(attributes)).lower().split()
    words = (set(re.split("[_-]+", name)) for name in names)
    return tag in ASIDE_TAGS or any(w & ASIDE_NAMES and not w & STATE_NAMES for w in words)


def parse(page: str) -> Element:
    """The page as a tree. Unclosed elements end with their parent, stray end tags are ignored."""
    root = at = Element("html", None)
    opened = Counter()  # open elements by tag, so that nothing is searched for in vain
    last = 0

    def leave(element: Element) -> Element:
        """Close everything up to ``element``, itself included."""
        up = at
        while up is not element.parent:
            opened[up.tag] -= 1
            up = up.parent
        return up

    for m in TOKEN.finditer(page):
        if m.start() > last:
            at.parts.append(page[last:m.start()])
        last = m.end()
        tag = (m["tag"] or "").lower()
        if not tag or tag == "html":
            continue
        if m["end"]:
            if opened[tag]:
                up = at
                while up.tag != tag:
                    up = up.parent
                at = leave(up)
            continue
        if tag in BLOCKS:  # a block ends an open paragraph
            closes, up = SELF_CLOSING.get(tag, set()) | {"p"}, at
            if any(opened[t] for t in closes):
                while up.parent is not None and up.tag not in closes and up.tag not in BLOCKS:
                    up = up.parent
                if up.tag in closes:
                    at = leave(up)
        element = Element(tag, at, is_aside(tag, m["attributes"]))
        at.parts.append(element)
        if tag not in VOID and not m["attributes"].endswith("/"):
            at = element
            opened[tag] += 1
    at.parts.append(page[last:])
    _settle_asides(root)
    return root


def _settle_asides(root: Element) -> None:
    """What lies inside an aside is one too, unless that "aside" wraps the page.

    An element wraps the page if it holds ``main``, or most of the page's text with its first heading. A
    form needs no heading for that.
    """
    elements = _elements(root)
    held = {id(e): [0, False, False] for e in elements}  # characters, main, h1
    for e in reversed(elements):
        own = held[id(e)]
        own[0] += sum(len(part) for part in e.parts if isinstance(part, str) and not part.isspace())
        own[1] |= e.tag == "main"
        own[2] |= e.tag == "h1"
        if e.parent is not None:
            above = held[id(e.parent)]
            above[0], above[1], above[2] = above[0] + own[0], above[1] or own[1], above[2] or own[2]
    for e in elements[1:]:
        chars, main, heading = held[id(e)]
        named = e.tag not in ASIDE_TAGS
        wraps = main or 2 * chars > held[id(root)][0] and (heading if named else e.tag == "form")
        # a body may follow a head that has no end tag
        e.aside = e.tag != "body" and (e.parent.aside or e.aside and not ((named or e.tag == "form") and wraps))


def _elements(root: Element) -> list[Element]:
    """All elements, parents first, without recursion, as pages may be nested very deeply."""
    found = [root]
    for element in found:
        found += [p for p in element.parts if isinstance(p, Element)]
    return found


def weigh(root: Element) -> list[Element]:
    """Count characters, tags and their link shares bottom up, then set each composite density."""
    elements = _elements(root)
    for e in reversed(elements):
        if e.aside:
            continue  # neither text nor tags of these count
        for part in e.parts:
            if isinstance(part, str):
                e.chars += len("".join(part.split()))
            elif not part.aside:
                e.chars, e.tags = e.chars + part.chars, e.tags + part.tags + 1
                e.link_chars, e.link_tags = e.link_chars + part.link_chars, e.link_tags + part.link_tags
        if e.tag == "a":
            e.link_chars, e.link_tags = e.chars, e.tags + 1
    links = root.link_chars / max(root.chars, 1)
    for e in elements:
        if e.chars:
            text = max(e.chars - e.link_chars, 1)
            base = math.log(e.chars / text * e.link_chars + links * e.chars + math.e)
            share = e.chars / max(e.link_chars, 1) * max(e.tags, 1) / max(e.link_tags, 1)
            e.density = e.chars / max(e.tags, 1) * max(math.log(share), 0.0) / base
    return elements


def main_elements(root: Element) -> list[Element]:
    """The outermost elements below the body that are as dense as the threshold, in page order."""
    elements = weigh(root)
    inner = [e for e in elements if not e.aside]
    children = lambda e: sum(p.density for p in e.parts if isinstance(p, Element))
    best = max(inner, key=children)
    path = [best]
    while path[-1].parent is not None and path[-1].tag != "body":
        path.append(path[-1].parent)
    if not children(best):
        return [root]
    if len(path) == 1:  # the article stands in the body itself
        return path
    threshold = min(e.density for e in path)
    found, stack = [], [path[-1]]
    while stack:
        e = stack.pop()
        if e is not path[-1] and e.density >= threshold:
            found.append(e)
        else:
            stack += [p for p in reversed(e.parts) if isinstance(p, Element) and not p.aside]
    return found


def block_texts(element: Element) -> list[str]:
    """The element's texts, one per block, with character references decoded and white space joined."""
    blocks, current = [], []
    stack: list = [element]
    while stack:
        part = stack.pop()
        if part is None:
            blocks.append("".join(current))
            current = []
        elif isinstance(part, str):
            current.append(html.unescape(part))
        elif part.tag == "br":
            current.append(" ")
        elif not part.aside:
            edge = [None] if part.tag in BLOCKS else []
            stack += [*edge, *reversed(part.parts), *edge]
    blocks.append("".join(current))
    return [text for block in blocks if (text := " ".join(block.split()))]


def main_text(page: str | None) -> str:
    """The article of one page; empty if there is none."""
    return "\n".join(text for e in main_elements(parse(page)) for text in block_texts(e)) if page else ""


def extract_main_text(pages: DataFrame, page: str = "html") -> DataFrame:
    """Add ``text``, the main text of every whole page; null and empty pages give an empty text."""
    return with_batch_columns(pages, [page], "text string", lambda pages: [[main_text(p) for p in pages]])
