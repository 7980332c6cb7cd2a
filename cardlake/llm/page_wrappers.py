"""Wrappers: regular expressions without unions that describe the pages of a host.

The pages' element trees are aligned one after another. What only some pages have
becomes optional, equal neighbours become a repeated group, and texts that differ become slots.
The wrapper then tells where the article is.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field
from difflib import SequenceMatcher

RAW = "script|style|noscript|template|textarea|iframe|svg|object|title"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>|</?[a-zA-Z][^>]*(?:>|\Z)|[^<]+|<", re.S | re.I)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base col embed hr input link meta param source track".split())
CLOSES_ITSELF = frozenset("p li dt dd tr td th option".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
MAIN = frozenset(("article", "main"))
# names of elements, classes and ids that hold no article text
ASIDE = frozenset((
    "nav header footer aside form button select menu dialog ad ads advert adverts advertisement banner sponsor sponsored promo "
    "navbar navigation breadcrumb breadcrumbs sidebar masthead cookie cookies consent notice notices alert newsletter subscribe signup "
    "comment comments respond reply replies discussion related share sharing social widget popup modal overlay copyright login search pagination toolbar"
).split())
# deeper elements hang side by side below this level, so that no page nests too deep to be walked
DEEPEST = 150


@dataclass
class Node:
    """An element (name: tag and class names), or a text if name is empty. A text of None is a slot."""

    name: str
    text: str | None = None
    children: list[Node] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    letters: int = 0
    seen: int = 1

    def words(self) -> frozenset[str]:
        return frozenset(re.split(r"[^a-z]+", self.name))

    def pattern(self) -> str:
        """The wrapper as a readable expression: #text is a slot, ? optional, + repeated."""
        inner = "".join(x.pattern() for x in self.children)
        if self.name:
            inner = f"<{self.name}>{inner}</>"
        elif not self.children:
            inner = "#text" if self.text is None else repr(self.text)
        return f"({inner})" + "+" * self.repeated + "?" * self.optional if self.repeated or self.optional else inner


def parse(page: str) -> Node:
    """The element tree of a page. Inline elements count as text; a line break or a missing end tag splits nothing that a browser keeps together."""
    root = Node("")
    stack, held = [root], []

    def flush() -> None:
        text = " ".join(html.unescape("".join(held)).split())
        held.clear()
        if text:
            own = Node("", text, letters=len(text))
            if len(stack) > DEEPEST:
                own = Node(stack[-1].name, children=[own])
            stack[min(len(stack), DEEPEST) - 1].children.append(own)

    for token in TOKEN.finditer(page):
        tag = token[3]
        if tag is None:
            if token[0][0] != "<" or token[0] == "<":
                held.append(token[0])
            continue
        tag = tag.lower()
        if tag in INLINE:
            names = re.split(r"[^a-z]+", _names(token[4]))
            if tag == "br":
                held.append(" ")
            # an inline element counts only if its names set it apart from the article
            if stack[-1].name.split(".")[0] != tag if token[2] else not ASIDE.intersection(names):
                continue
        flush()
        if token[2]:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].name.split(".")[0] == tag:
                    del stack[k:]
                    break
        elif tag not in VOID:
            if tag in CLOSES_ITSELF and stack[-1].name.split(".")[0] == tag:
                stack.pop()
            names = _names(token[4])
            node = Node(f"{tag}.{names}" if names else tag)
            if len(stack) < DEEPEST:
                stack[-1].children.append(node)
            elif len(stack) > DEEPEST:
                node.name = ".".join([node.name, *sorted(ASIDE & stack[-1].words())])
            if token[4][-1:] != "/":
                stack.append(node)
    flush()
    return root


def _names(attributes: str) -> str:
    if "=" not in attributes:
        return ""
    return ".".join(sorted({x for found in NAMED.findall(attributes) for x in "".join(found).lower().split()}))


def fold(node: Node) -> Node:
    """Equal neighbours become one repeated element."""
    out: list[Node] = []
    for child in node.children:
        child = fold(child)
        if out and child.name and out[-1].name == child.name:
            out[-1] = merge(out[-1], child)
            out[-1].repeated, out[-1].seen = True, 1
        else:
            out.append(child)
    return Node(node.name, node.text, out, node.optional, node.repeated, node.letters)


def merge(a: Node, b: Node) -> Node:
    """The least general wrapper of two aligned elements or texts."""
    out = Node(a.name, a.text if a.text == b.text else None, [], a.optional or b.optional, a.repeated or b.repeated, a.letters + b.letters, a.seen + b.seen)
    match = SequenceMatcher(None, [x.name for x in a.children], [x.name for x in b.children], autojunk=False)
    for kind, a0, a1, b0, b1 in match.get_opcodes():
        if kind == "equal":
            out.children += [merge(x, y) for x, y in zip(a.children[a0:a1], b.children[b0:b1])]
        else:
            for x in a.children[a0:a1] + b.children[b0:b1]:
                x.optional = True
                out.children.append(x)
    return out


def _slots(node: Node) -> int:
    """Length of the texts in an element that may be an article's."""
    if not node.name and not node.children:
        return node.letters
    return 0 if ASIDE & node.words() else sum(map(_slots, node.children))


def article_path(wrapper: Node) -> list[str]:
    """Names of the elements from the page down to the one that holds the article.

    The article or main element with most text; else the innermost one that has most of the text outside menus, adverts and the like.
    """
    best: tuple[int, list[str]] = (0, [])

    def marked(node: Node, path: list[str]) -> None:
        nonlocal best
        for child in node.children:
            if child.name and not ASIDE & child.words():
                own = [*path, child.name]
                if child.name.split(".")[0] in MAIN and (size := _slots(child)) > best[0]:
                    best = size, own
                marked(child, own)

    marked(wrapper, [])
    if best[0]:
        return best[1]
    path, node = [], wrapper
    while node.children:
        inner = max(node.children, key=_slots)
        if not inner.name or inner.repeated or inner.name.split(".")[0] in CLOSES_ITSELF | HEADINGS or _slots(inner) < 0.7 * _slots(node):
            break
        path.append(inner.name)
        node = inner
    return path


def blocks(root: Node, path: list[str]) -> list[str] | None:
    """Texts of the article in page order; None if the page lacks the path."""
    out: list[str] = []
    found = not path

    def read(node: Node, depth: int, titled: bool = False) -> None:
        nonlocal found
        for child in node.children:
            if not child.name:
                if depth == len(path) and child.text and not titled:
                    out.append(child.text)
            elif depth < len(path):
                if child.name == path[depth]:
                    found |= depth + 1 == len(path)
                    read(child, depth + 1)
            else:
                tag = child.name.split(".")[0]
                away = ASIDE & child.words()
                # the headings of an article's own header are part of it
                if tag in HEADINGS or not away:
                    read(child, depth, titled and tag not in HEADINGS)
                elif away == {"header"}:
                    read(child, depth, True)

    read(root, 0)
    return out if found else None


def infer(pages: list[str]) -> tuple[Node, list[str]]:
    """Wrapper of a host's pages and path of the article in it."""
    trees = [parse(x) for x in dict.fromkeys(pages)]
    wrapper = fold(trees[0])
    for tree in trees[1:]:
        wrapper = merge(wrapper, fold(tree))
    return wrapper, article_path(wrapper)


def article(page: str | None, path: list[str] | None) -> str:
    """The article's text: one line per block."""
    if not page:
        return ""
    tree = parse(page)
    found = blocks(tree, path) if path else None
    if found is None:
        found = blocks(tree, article_path(fold(tree)))
    return "\n".join(found or ())
