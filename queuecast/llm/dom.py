"""A small tolerant HTML reader: block elements as nodes, and their text in page order."""

import html
import re
from dataclasses import dataclass, field

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup and never main text.
RAW = frozenset("script style noscript template svg iframe object textarea title select".split())
#: Elements that run on within a line of text.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr input button".split())
#: An open element of the first kind ends where one of the second begins.
ENDED_BY = {
    "p": frozenset("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
                   "header hr main menu nav ol p pre section table ul".split()),
    "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]), "option": frozenset(["option"]),
    "tr": frozenset(["tr", "tbody", "tfoot"]), "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]),
}
#: Quotes hold a tag open only right after an equals sign.
_TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*(?:>|\Z)|(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+)>)""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role|itemprop|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_TOKENS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Page:
    """Nodes in page order; node 0 is the page itself and a parent comes before its children."""

    tags: list[str] = field(default_factory=lambda: ["html"])
    parents: list[int] = field(default_factory=lambda: [-1])
    names: list[frozenset[str]] = field(default_factory=lambda: [frozenset()])
    marks: list[bool] = field(default_factory=lambda: [False])
    texts: list[tuple[int, int, str, bool]] = field(default_factory=list)  # node, block, text, within a link


def _self_closed(attributes: str) -> bool:
    """Whether a tag ends with a slash of its own; one that ends an unquoted value belongs to the value."""
    return attributes.endswith("/") and "=" not in re.split(r"[\s\"']", attributes)[-1]


def read_page(source: str, mark: str | None = None) -> Page:
    """Parse any text as HTML. ``mark`` names an attribute whose presence is noted in ``marks``."""
    page = Page()
    stack, open_tags = [0], ["html"]
    depths: dict[str, list[int]] = {}  # where each tag is open, the page's own node left out
    links = block = at = 0

    def close(depth: int) -> None:
        for tag in reversed(open_tags[depth:]):
            depths[tag].pop()
        del stack[depth:], open_tags[depth:]

    def add(upto: int) -> None:
        if upto > at:
            page.texts.append((stack[-1], block, source[at:upto], links > 0))

    position = 0
    while found := _TAG.search(source, position):
        add(found.start())
        at = position = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if tag == "a":
            links = 0 if found[1] else 1
        if tag == "svg" and _self_closed(found[3]):
            continue
        if tag in RAW and not found[1]:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(source, at)
            at = position = end.end() if end else len(source)
            continue
        if tag in INLINE or tag in RAW:
            continue
        block += 1
        if found[1]:
            if depths.get(tag):
                close(depths[tag][-1])
                links = 0
            continue
        if tag in VOID:
            continue
        while len(stack) > 1 and tag in ENDED_BY.get(open_tags[-1], ()):
            close(-1)
        if tag == "html" or tag == "body" and depths.get(tag):
            continue
        attributes = found[3]
        names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)) if "=" in attributes else ""
        page.tags.append(tag)
        page.parents.append(stack[-1])
        page.names.append(frozenset(t.lower() for t in _TOKENS.findall(names)))
        page.marks.append(mark is not None and mark in attributes)
        stack.append(len(page.tags) - 1)
        depths.setdefault(tag, []).append(len(open_tags))
        open_tags.append(tag)
    add(len(source))
    return page


def block_text(page: Page, kept: list[bool]) -> str:
    """Text of the kept nodes: references decoded, one space for white space in a block, a line per block."""
    blocks: dict[int, list[str]] = {}
    for node, block, text, _ in page.texts:
        if kept[node]:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join(html.unescape("".join(parts)).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)
