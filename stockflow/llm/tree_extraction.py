"""Main text of web pages by scoring the element tree.

Every block of text passes points for its length and commas to the elements
around it, less to farther ones, and an element's points are discounted by the
share of its text that lies in links.  The best element is the article; its
siblings are kept unless links make up much of them.  Menus, notices, forms,
adverts, comments and similar parts count for nothing and are left out, unless
such a name or form stands around nearly all of the page or its main article.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Elements without an end tag.
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose content is not markup.
_RAW = frozenset("script style textarea title noscript template iframe".split())
# Elements that never hold article text.
_DROPPED = frozenset("head nav footer aside button select script style textarea title noscript template iframe svg".split())
# Elements that flow inside a block of text.
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that a block start closes when left open.
_ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
           "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_SCOPE = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table"}, "th": {"table"}}
_HEADINGS = frozenset("h1 h2 h3".split())
# Words in a class, id or role that mark a part beside the article.
_BESIDE = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie
    cookies disqus footer menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies
    share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
# Of these, names that page builders also give to parts of an article.
_BUILDERS = frozenset("banner social widget".split())

#: A part named as beside the article is not when it holds this share of the page's text without links.
_NEARLY_ALL = 0.8
#: A part with a builder's name belongs to the article from this many characters without links on.
_PARAGRAPH = 80

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([A-Za-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>", re.DOTALL)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_WORDS = re.compile(r"[a-z]+")


@dataclass
class Element:
    tag: str
    parent: Element | None
    dropped: bool
    beside: bool = False
    within: bool = False
    #: Whether the name that makes it ``beside`` is only a builder's.
    built: bool = False
    #: The element itself or one around it is an article.
    inside: bool = False
    points: float = 0.0
    chars: int = 0
    linked: int = 0

    def score(self) -> float:
        return self.points * (1 - self.linked / self.chars) if self.chars else 0.0


@dataclass
class Block:
    """Text without a block boundary, directly inside ``owner``."""

    owner: Element
    text: str
    linked: int


@dataclass
class _Page:
    blocks: list[Block] = field(default_factory=list)
    pieces: list[tuple[str, bool]] = field(default_factory=list)

    def end(self, owner: Element) -> None:
        """Close the running block: decode references and make white space single."""
        if self.pieces:
            text = " ".join(html.unescape("".join(t for t, _ in self.pieces)).split())
            if text and not owner.dropped:
                linked = sum(len(t) for t, link in self.pieces if link)
                self.blocks.append(Block(owner, text, min(linked, len(text))))
            self.pieces = []


def _beside(attributes: str) -> set[str]:
    """The names of an element that mark a part beside the article."""
    names = " ".join("".join(m) for m in _NAMES.findall(attributes)).lower()
    return _BESIDE.intersection(_WORDS.findall(names)) if names else set()


def parse(page: str) -> list[Block]:
    """Text blocks of a page in order, without parts that never hold an article; open elements end where others begin."""
    root = Element("", None, False)
    stack, out, links, at = [root], _Page(), 0, 0
    owners = [root]  # the open elements that are not inline
    opened: Counter[str] = Counter()
    last_end = page.rfind(">")

    def close(upto: int) -> None:
        nonlocal links
        gone = stack[upto:]
        if any(e.tag not in _INLINE for e in gone):
            out.end(owners[-1])
            del owners[len(owners) - sum(e.tag not in _INLINE for e in gone):]
        links -= sum(e.tag == "a" for e in gone)
        opened.subtract(e.tag for e in gone)
        del stack[upto:]

    while True:
        # Behind the last ">" no tag can end: what is left is text, up to a comment without an end.
        m = _TAG.search(page, at) if at <= last_end else None
        text = page[at:m.start()] if m else re.split("<[!?]", page[at:], maxsplit=1)[0]
        if text and not stack[-1].dropped:
            out.pieces.append((text, links > 0))
        if not m:
            break
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if m[1]:
            for k in range(len(stack) - 1, 0, -1) if opened[tag] else ():
                if stack[k].tag == tag:
                    close(k)
                    break
                if tag in _INLINE and stack[k].tag not in _INLINE:
                    break  # an inline end tag never closes a block
            continue
        if tag in _VOID:
            if tag == "br":
                out.pieces.append((" ", False))
            elif tag == "hr":
                out.end(owners[-1])
            continue
        ends = _CLOSES.get(tag) or ({"p"} if tag in _ENDS_PARAGRAPH else ())
        for k in range(len(stack) - 1, 0, -1) if any(opened[e] for e in ends) else ():
            if stack[k].tag in ends:
                close(k)
                if tag not in ("tr", "td", "th"):
                    break
            elif stack[k].tag in _SCOPE.get(tag, ("table", "td", "th", "button")):
                break
        if tag not in _INLINE:
            out.end(owners[-1])
        names = set() if tag in ("html", "body", "article", "main") else _beside(m[3])
        beside = tag == "form" or bool(names)
        dropped = (stack[-1].dropped or tag in _DROPPED or (tag == "header" and not stack[-1].inside)
                   or beside and tag in _INLINE)
        if tag in _RAW:
            close_tag = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(page, at)
            at = close_tag.end() if close_tag else len(page)
            continue
        stack.append(Element(tag, stack[-1], dropped, beside, beside or stack[-1].within,
                             tag != "form" and bool(names) and names <= _BUILDERS,
                             stack[-1].inside or tag in ("article", "main")))
        opened[tag] += 1
        if tag not in _INLINE:
            owners.append(stack[-1])
        links += tag == "a"
    out.end(owners[-1])
    return out.blocks


def _upwards(blocks: list[Block]) -> list[Element]:
    """All elements around the blocks, each before its parent."""
    seen: set[int] = set()
    chains = []
    for b in blocks:
        e, chain = b.owner, []
        while e is not None and id(e) not in seen:
            seen.add(id(e))
            chain.append(e)
            e = e.parent
        chains.append(chain)
    # A chain ends below an element of an earlier one, so later chains come first.
    return [e for chain in reversed(chains) for e in chain]


def _without_beside(blocks: list[Block]) -> list[Block]:
    """Blocks outside the parts beside the article; a part around the article itself is none."""
    if not any(b.owner.within for b in blocks):
        return blocks
    elements = _upwards(blocks)
    held = dict.fromkeys(map(id, elements), 0)
    for b in blocks:
        held[id(b.owner)] += len(b.text) - b.linked
    total = sum(held.values())
    article = set()  # elements that hold an article with most of the text, and that article
    for e in elements:
        if e.tag in ("article", "main") and 2 * held[id(e)] > total:
            article.add(id(e))
        if e.parent is not None:
            held[id(e.parent)] += held[id(e)]
            if id(e) in article:
                article.add(id(e.parent))
    good = {}
    for e in reversed(elements):
        n = held[id(e)]
        own = not e.beside or id(e) in article or n > _NEARLY_ALL * total or e.built and n >= _PARAGRAPH
        good[id(e)] = own and (e.parent is None or good[id(e.parent)])
    return [b for b in blocks if good[id(b.owner)]]


def main_text(page: str | None) -> str:
    """Blocks of the best element and its good siblings, joined by spaces; "" for a page without text."""
    blocks = _without_beside(parse(page or ""))
    scored: dict[int, Element] = {}
    for b in blocks:
        points = 1 + b.text.count(",") + min(len(b.text) / 100, 3)
        around = b.owner.parent if b.owner.tag in ("p", "pre", "li", "td", "blockquote", *_HEADINGS) else b.owner
        if around is None:
            continue
        around.points += points
        around.chars += len(b.text)
        around.linked += b.linked
        while around is not None and id(around) not in scored:
            scored[id(around)] = around
            around = around.parent
    if not scored:
        return " ".join(b.text for b in blocks)
    elements = [e for e in _upwards(blocks) if id(e) in scored]
    for e in elements:  # half of the points goes on to the next element around
        if e.parent is not None:
            e.parent.points += e.points / 2
            e.parent.chars += e.chars
            e.parent.linked += e.linked
    best = max(scored.values(), key=Element.score)
    up = best
    while up is not None and up.tag != "article":
        up = up.parent
    best = up or best
    least = max(10.0, best.score() / 5)
    elements, kept = _upwards(blocks), {}
    size = {id(e): np.zeros(2) for e in elements}  # all text and that in links
    for b in blocks:
        size[id(b.owner)] += len(b.text), b.linked
    for e in elements:
        if e.parent is not None:
            size[id(e.parent)] += size[id(e)]
    for e in reversed(elements):
        if e is best:
            kept[id(e)] = True
        elif e.parent is best.parent and e.tag == "article":
            kept[id(e)] = e.score() >= least
        elif e.parent is best.parent and best.tag != "article":
            # A part beside the best one belongs to the text unless links make up much of it.
            chars, linked = size[id(e)]
            kept[id(e)] = 4 * linked <= chars
        else:
            kept[id(e)] = e.parent is not None and kept[id(e.parent)]
    return " ".join(b.text for b in blocks if kept[id(b.owner)])


@F.arrow_udf(StringType())
def extract_text(pages: pa.Array) -> pa.Array:
    """Main text of each page; an empty string for a null or empty one."""
    return pa.array([main_text(p.as_py()) for p in pages], pa.string())
