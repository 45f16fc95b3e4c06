"""Split an HTML page into its leaf blocks: runs of text between block-level tags."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

#: Elements that flow inside a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr "
    # Formulas.
    "math mfrac mi mn mo mover mpadded mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder "
    "munderover semantics".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never shown as text of the page.
UNSEEN = frozenset("script style template noscript title textarea iframe object svg select annotation annotation-xml".split())
#: Elements that end an open paragraph when they begin.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main "
    "menu nav ol p pre section table ul".split()
)
#: Elements that end an open one of the same kind, up to the list or table around them.
SIBLINGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
}
#: A comment, a tag with its attributes, or another declaration.
TOKEN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|(/?)([a-zA-Z][^\s/>]*+)((?:[^"'>]++|"[^"]*+"|'[^']*+')*+>|[^>]*+(?:>|\Z))|[!?/][^>]*+(?:>|\Z))""",
    re.S,
)
#: Where the page goes on after elements of ``UNSEEN`` that are never closed. All others last to its end.
UNCLOSED = {
    "svg": re.compile(rf"<(?=/?(?:{'|'.join(sorted(ENDS_PARAGRAPH))}|body|li|span)[\s/>])", re.I),
    **dict.fromkeys(("object", "select", "annotation", "annotation-xml"), re.compile("")),
}
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
NAME_PARTS = re.compile(r"[a-zA-Z]+")


class Leaf(NamedTuple):
    """``path``: names of the block-level tags around the text, and ``.word`` for each word of
    their class, id and role. ``linked``: characters that stand inside links."""

    path: frozenset[str]
    text: str
    linked: int


def leaves(html: str) -> list[Leaf]:
    """The blocks of a page in order, with character references decoded and each run of
    white space turned into one space. Blocks without text are left out."""
    found: list[Leaf] = []
    stack: list[tuple[str, frozenset[str]]] = [("", frozenset())]
    opened: dict[str, int] = {}
    parts: list[str] = []
    linked = 0

    def finish() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            found.append(Leaf(stack[-1][1], text, linked))
        parts.clear()
        linked = 0

    def close(names: set[str]) -> None:
        while True:
            name, _ = stack.pop()
            opened[name] -= 1
            if name in names:
                return

    pos = links = 0
    while pos < len(html):
        token = TOKEN.search(html, pos)
        text = html[pos : token.start() if token else len(html)]
        if text:
            if "&" in text:
                text = unescape(text)
            parts.append(text)
            if links:
                linked += len(text)
        if not token:
            break
        pos = token.end()
        ending, name, rest = token.groups()
        if not name:
            continue
        name = name.lower()
        if name in INLINE:
            if name == "a":
                links = 0 if ending else 1
            continue
        if name == "br":
            parts.append(" ")
            continue
        if not name.startswith("annotation"):  # stands within a formula
            finish()
        if ending:
            if opened.get(name):
                close({name})
            continue
        if name in UNSEEN:
            if not rest.endswith("/>") or name != "svg":
                end = re.compile(rf"</{name}(?=[\s/>])", re.I).search(html, pos)
                if not end and name in UNCLOSED:
                    end = UNCLOSED[name].search(html, pos)
                pos = end.start() if end else len(html)
            continue
        if name in VOID:
            continue
        if name in ENDS_PARAGRAPH and opened.get("p"):
            close({"p"})
        elif name in SIBLINGS:
            same, around = SIBLINGS[name]
            above = next((n for n, _ in reversed(stack) if n in same or n in around), "")
            if above in same:
                close({above} if name != "tr" else same)
        path, own = stack[-1][1], {name}
        for quoted in NAMED.findall(rest):
            own.update("." + w.lower() for w in NAME_PARTS.findall("".join(quoted)))
        stack.append((name, path if own <= path else path | own))
        opened[name] = opened.get(name, 0) + 1
        links = 0
    finish()
    return found


def plain_text(html: str) -> str:
    """All shown text of a page, one block a line."""
    return "\n".join(leaf.text for leaf in leaves(html))
