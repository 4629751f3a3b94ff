"""Main text of web pages, found by scoring the tree of elements."""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CLOSES_P = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
SAME_CLOSES = frozenset("li dt dd tr td th option".split())
# Elements that are never part of an article.
DROPPED = frozenset("head script style noscript template nav footer aside button select textarea iframe object svg canvas dialog menu".split())
# What a page's head holds; any other element ends it.
HEAD_PARTS = frozenset("base link meta title script style noscript template".split())
NOISE = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisements?|advertising|sponsor(?:ed)?|promos?|banners?|side-?bars?|nav(?:bar|igation)?|menus?|breadcrumbs?|footers?|(?<!article.)(?<!entry.)(?<!post.)(?<!story.)headers?|mastheads?|"
    r"comments?|disqus|repl(?:y|ies)|notices?|cookies?|consent|gdpr|pop-?ups?|modals?|overlays?|newsletters?|subscri(?:be|ption)|shar(?:e|ing)|social|related|recommended|widgets?|forms?|login|search)(?:$|[\s_-])",
    re.IGNORECASE,
)
# What can hold more text than the article, or all text of a page that has none.
APART = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|repl(?:y|ies)|cookies?|consent|gdpr|pop-?ups?|modals?|overlays?)(?:$|[\s_-])", re.IGNORECASE)
NOISY_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu menubar".split())
LEVELS = 5
# Shorter blocks are no paragraphs.
PARAGRAPH = 25
# Beside the best element, what has a smaller share of its text in links belongs to the article.
FEW_LINKS = 0.25


class Node:
    __slots__ = ("tag", "parent", "depth", "block", "dropped", "score", "length", "linked", "noise", "in_article")

    def __init__(self, tag: str, parent: Node | None, dropped: bool):
        self.tag, self.parent, self.dropped = tag, parent, dropped
        self.depth: int = parent.depth + 1 if parent else 0
        # The closest element that is not part of a line of text.
        self.block: Node = parent.block if parent and tag in INLINE else self
        self.score, self.length, self.linked = 0.0, 0, 0
        self.noise: Noise | None = parent and parent.noise
        self.in_article: bool = tag in ("article", "main") or bool(parent and parent.in_article)


class Noise:
    """An element named like something around the article, and the paragraphs in it."""

    __slots__ = ("outer", "apart", "titled", "points", "article_points", "dropped")

    def __init__(self, outer: Noise | None, apart: bool):
        self.outer, self.apart, self.titled, self.dropped = outer, apart, False, False
        self.points = self.article_points = 0.0


class Page(HTMLParser):
    """Reads a page into blocks of text, each with the element that holds it."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.at = Node("html", None, False)
        # The open elements of each tag, outermost first: nothing has to walk up the tree.
        self.open: dict[str, list[Node]] = defaultdict(list)
        self.blocks: list[tuple[Node, str, int]] = []
        self.noises: list[Noise] = []
        self.parts: list[str] = []
        self.links = self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((self.at.block, text, min(self.linked, len(text))))
        self.parts, self.linked = [], 0

    def leave(self, node: Node) -> None:
        while True:
            left, self.at = self.at, self.at.parent
            self.open[left.tag].pop()
            self.links -= left.tag == "a"
            if left is node:
                break

    def end_head(self) -> None:
        """A head without an end tag ends where the first thing comes that belongs to the body."""
        if self.open["head"]:
            self.leave(self.open["head"][-1])

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in INLINE:
            self.end_block()
        if tag not in HEAD_PARTS and tag != "html":
            self.end_head()
        if tag in VOID or tag in ("html", "body"):
            return
        # No element that closes a paragraph is ever inside an open one.
        if tag in CLOSES_P and self.open["p"]:
            self.leave(self.open["p"][-1])
        if tag in SAME_CLOSES and self.open[tag]:
            same = self.open[tag][-1]
            if not any(self.open[t] and self.open[t][-1].depth > same.depth for t in ("ul", "ol", "dl", "table")):
                self.leave(same)
        names = " ".join(v for k, v in attrs if k in ("class", "id") and v)
        self.at = Node(tag, self.at, self.at.dropped or self.is_dropped(tag, dict(attrs)))
        self.open[tag].append(self.at)
        # A form can be around the whole page, so it is judged like elements named like noise.
        if tag not in ("article", "main") and not self.at.dropped and ("form" in (tag, dict(attrs).get("role")) or NOISE.search(names)):
            self.at.noise = Noise(self.at.noise, bool(APART.search(names)))
            self.noises.append(self.at.noise)
        if tag == "h1" and self.at.noise:
            self.at.noise.titled = True
        self.links += tag == "a"

    def is_dropped(self, tag: str, attrs: dict) -> bool:
        if tag in DROPPED or tag == "header" and not self.at.in_article:
            return True
        return attrs.get("role") in NOISY_ROLES or tag == "article" and "comment" in f"{attrs.get('class') or ''} {attrs.get('id') or ''}".lower()

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        if self.open[tag]:
            self.leave(self.open[tag][-1])

    def handle_data(self, data: str) -> None:
        if self.at.tag == "head" and data.strip():
            self.end_head()
        if not self.at.dropped:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)

    def without_noise(self) -> list[tuple[Node, str, int]]:
        """The blocks outside of noise.

        An element that is only named like noise is a wrapper if it holds most of the
        page's paragraphs or most of those in article elements, without the noise in
        it. Comments and the like also need the page's title for that.
        """
        total = article_total = 0.0
        for holder, text, linked in self.blocks:
            if len(text) >= PARAGRAPH:
                worth = points(text) * (1 - linked / len(text))
                total, article_total = total + worth, article_total + worth * holder.in_article
                if holder.noise:
                    holder.noise.points += worth
                    holder.noise.article_points += worth * holder.in_article
        # Inner elements come after those around them.
        for noise in reversed(self.noises):
            most = 2 * noise.points > max(total, 1e-6) or 2 * noise.article_points > max(article_total, 1e-6)
            if not most or noise.apart and not noise.titled:
                noise.dropped = True
                total, article_total = total - noise.points, article_total - noise.article_points
            elif noise.outer:
                noise.outer.points += noise.points
                noise.outer.article_points += noise.article_points
                noise.outer.titled |= noise.titled
        for noise in self.noises:
            noise.dropped |= bool(noise.outer and noise.outer.dropped)
        return [b for b in self.blocks if not (b[0].noise and b[0].noise.dropped)]


def points(text: str) -> float:
    return 1 + text.count(",") + min(len(text) / 100, 3)


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, joined by one space.

    Every block passes points for its length and commas to the elements around
    it, less for each level up. An element's points are discounted by the share of
    its text that is in links. The best element is kept together with siblings
    that score well or have few links, or the whole article element around it. Menus, headers,
    footers, side bars, notices, adverts, forms, scripts and comments never
    count; an element around the article does, whatever its name, also a form. NULL, empty and broken pages without text give an empty text.
    """
    page = Page()
    page.feed(html or "")
    page.close()
    page.end_block()
    blocks = page.without_noise()
    for holder, text, linked in blocks:
        holder.length, holder.linked = holder.length + len(text), holder.linked + linked
    scored: dict[int, Node] = {}
    for holder, text, _ in blocks:
        worth_of_text, node = points(text), holder if holder.tag not in ("p", "h1", "h2", "h3", "h4", "h5", "h6", "pre", "li", "blockquote") else holder.parent
        for level in range(LEVELS):
            if node is None:
                break
            node.score += worth_of_text / (level + 1)
            if node is not holder:
                node.length, node.linked = node.length + len(text), node.linked + (holder.linked if holder.length == len(text) else 0)
            scored[id(node)] = node
            node = node.parent
    if not scored:
        return ""
    worth = {k: n.score * (1 - min(1.0, n.linked / max(n.length, 1))) for k, n in scored.items()}
    best = scored[max(worth, key=worth.get)]
    kept, around = {id(best)}, best
    while around.parent:
        if around.tag in ("article", "main"):
            kept = {id(around)}
        around = around.parent
    if kept == {id(best)}:
        kept |= {k for k, n in scored.items() if n.parent is best.parent and worth[k] >= 0.2 * worth[id(best)]}
        kept |= _beside(best, blocks)
    inside: dict[int, bool] = {}
    return " ".join(text for holder, text, _ in blocks if _inside(holder, kept, inside) or -id(holder) in kept)


def _beside(best: Node, blocks: list[tuple[Node, str, int]]) -> set[int]:
    """The siblings with few links: headings, paragraphs and sections.

    An element that is alone in its parent stands for it, so its siblings are those
    of the closest element around it that has any. Text right in that element has its
    negative id.
    """
    around, node = {}, best
    while node.parent:
        node = node.parent
        around[id(node)] = len(around)
    # By distance of the common element: length and linked length of each sibling.
    found: dict[int, dict[int, list[int]]] = {}
    # The common element and the sibling for each element already looked up; None for those in the best one.
    places: dict[int, tuple[int, int] | None] = {id(best): None}
    for holder, text, linked in blocks:
        if id(holder) in around:
            place = around[id(holder)], -id(holder)
        else:
            node, path = holder, []
            while id(node) not in places and id(node) not in around:
                path.append(id(node))
                node = node.parent
            place = (around[id(node)], path[-1]) if id(node) in around else places[id(node)]
            places.update(dict.fromkeys(path, place))
        if place:
            sizes = found.setdefault(place[0], {}).setdefault(place[1], [0, 0])
            sizes[0], sizes[1] = sizes[0] + len(text), sizes[1] + linked
    siblings = found[min(found)] if found else {}
    return {k for k, (length, linked) in siblings.items() if linked < FEW_LINKS * length}


def _inside(node: Node | None, kept: set[int], known: dict[int, bool]) -> bool:
    """Whether an element or one around it is ``kept``; ``known`` holds what was found for others."""
    path = []
    while node is not None and id(node) not in kept and id(node) not in known:
        path.append(id(node))
        node = node.parent
    found = node is not None and (id(node) in kept or known[id(node)])
    known.update(dict.fromkeys(path, found))
    return found


@F.pandas_udf(T.StringType())
def extracted_text(pages: pd.Series) -> pd.Series:
    """Main text of each whole page."""
    return pd.Series([main_text(x) for x in pages], dtype=object)
