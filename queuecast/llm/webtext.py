"""Main text of web pages: boosted trees judge DOM nodes, a tree-wide decoding keeps them consistent.

The trees look at what a node and its subtree are made of: text, link density, tags, depth,
siblings and the words in its attributes. They are trained on pages written from the layouts
in ``training_page``, where the main text is known. Decoding picks the likeliest set of nodes
in which nothing is kept inside something dropped.
"""

import random
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuecast.llm.boosting import BoostedTrees, fit_trees
from queuecast.llm.dom import Page, block_text, read_page
from queuecast.runtime import ship_package

TRAINING_PAGES = 500
#: Words in class, id and role attributes, by what they say about an element.
ATTRIBUTE_WORDS = {
    "main": "article content entry main post story text body page single hentry blog",
    "navigation": "nav navigation navbar menu breadcrumb breadcrumbs pagination pager toc tabs links skip",
    "frame": "header footer masthead banner logo copyright colophon topbar bottom top",
    "aside": "sidebar aside widget related recommended popular trending complementary rail recent tags",
    "advert": "ad ads advert advertisement adslot sponsor sponsored promo promotion outbrain taboola",
    "notice": "cookie cookies consent notice alert gdpr popup modal overlay dialog privacy disclaimer message warning",
    "form": "form search newsletter subscribe signup login register contact input",
    "comment": "comment comments reply replies respond discussion disqus review reviews thread",
    "social": "share sharing social follow author bio meta byline",
}
_KIND_OF = {word: k for k, words in enumerate(ATTRIBUTE_WORDS.values()) for word in words.split()}
TAG_KINDS = ["article", "main", "section", "div", "p", "nav", "header", "footer", "aside", "form", "li", "table", "figure",
             "h1 h2 h3 h4 h5 h6", "ul ol dl", "pre blockquote", "dialog fieldset button", "head"]
_TAG_KIND = {tag: k for k, tags in enumerate(TAG_KINDS) for tag in tags.split()}
_KINDS, _TAGS = len(ATTRIBUTE_WORDS), len(TAG_KINDS)
_NAME_BIT = {word: 1 << _TAGS + kind for word, kind in _KIND_OF.items()}


def node_features(page: Page) -> np.ndarray:
    """One row per node: subtree text and densities, place among its siblings, tags and attribute words."""
    n, parents = len(page.tags), page.parents
    text, linked, blocks, nodes = [0] * n, [0] * n, [0] * n, [1] * n
    for node, _, piece, link in page.texts:
        if size := 0 if piece.isspace() else len(piece) - piece.count(" "):
            text[node] += size
            linked[node] += size * link
            blocks[node] += 1
    # Sets of tag kinds and attribute words are bits of a number.
    own = [
        (1 << _TAG_KIND[tag] if tag in _TAG_KIND else 0) | sum({_NAME_BIT[w] for w in names if w in _NAME_BIT})
        for tag, names in zip(page.tags, page.names)
    ]
    above, inside, depth, order, siblings = [0] * n, own.copy(), [0] * n, [0] * n, [0] * n
    for i in range(1, n):
        up = parents[i]
        depth[i], order[i], above[i] = depth[up] + 1, siblings[up], above[up] | own[up]
        siblings[up] += 1
    for i in range(n - 1, 0, -1):
        up = parents[i]
        text[up] += text[i]
        linked[up] += linked[i]
        nodes[up] += nodes[i]
        blocks[up] += blocks[i]
        inside[up] |= inside[i]
    counts = np.array([text, linked, blocks, nodes, depth, order, siblings], float)
    text, linked, blocks, nodes, depth, order, siblings = counts
    up = np.maximum(parents, 0)
    bits = (np.array([own, above, inside], np.int64)[:, :, None] >> np.arange(_TAGS + _KINDS)) & 1
    return np.column_stack([
        np.log1p(text), linked / np.maximum(text, 1), text / nodes, text / np.maximum(blocks, 1),
        text / max(text[0], 1), text / np.maximum(text[up], 1), depth, order, siblings[up] - order, siblings, *bits,
    ])


def choose_nodes(page: Page, log_odds: np.ndarray) -> list[bool]:
    """The likeliest choice of nodes in which a dropped node has no kept descendant."""
    n = len(page.tags)
    keep, drop = -np.logaddexp(0, -log_odds), -np.logaddexp(0, log_odds)
    keep, drop = keep.tolist(), drop.tolist()
    for i in range(n - 1, 0, -1):
        up = page.parents[i]
        keep[up] += max(keep[i], drop[i])
        drop[up] += drop[i]
    kept = [True] * n
    for i in range(1, n):
        kept[i] = kept[page.parents[i]] and keep[i] > drop[i]
    return kept


_KNOWN = "data-main"


def training_page(rng: random.Random) -> str:
    """A made-up page whose main text lies in elements with the attribute ``data-main``."""
    letters = "etaoinshrdlucmfwypvbgk"

    def words(low: int, high: int) -> str:
        return " ".join("".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(rng.randint(low, high)))

    def named(*names: str) -> str:
        return f' {rng.choice(["class", "class", "id"])}="{rng.choice(names)}"' if names else ""

    def links(tag: str) -> str:
        items = "".join(f'<li><a href="/{words(1, 1)}">{words(1, 3)}</a></li>' for _ in range(rng.randint(2, 9)))
        return f"<{tag}>{items}</{tag}>" if rng.random() < 0.8 else items.replace("li>", "span>")

    def wrap(tag: str, names: list[str], inner: str) -> str:
        return f"<{tag}{named(*names)}>{inner}</{tag}>"

    def plain() -> str:
        size = rng.choice([(1, 6), (5, 30), (20, 60)])
        return rng.choice([words(*size), f"<p>{words(*size)}</p>", f"<p>{words(*size)}</p><p>{words(3, 20)}</p>"])

    def either(tag: str, names: list[str], inner: str) -> str:
        """By tag alone, or by the names of a plain element."""
        return wrap(tag, [], inner) if tag != "div" and rng.random() < 0.5 else wrap(rng.choice([tag, "div"]), names, inner)

    navigation = lambda: either("nav", ["nav", "main-menu", "navbar", "menu", "breadcrumbs", "site-navigation"], links("ul"))
    header = lambda: either("header", ["header", "site-header", "masthead", "top-bar"], rng.choice([
        words(1, 5), f"<h1>{words(1, 4)}</h1>", f"<div class=logo>{words(1, 3)}</div>{navigation()}", f"<p>{words(3, 12)}</p>"]))
    footer = lambda: either("footer", ["footer", "site-footer", "copyright"], f"&copy; {plain()}" + rng.choice(["", links("ul")]))
    advert = lambda: wrap(rng.choice(["div", "div", "aside", "section"]),
                          ["ad", "ads", "advert", "ad-slot", "sponsored", "promo-box", "advertisement"], plain())
    aside = lambda: either("aside", ["sidebar", "related-posts", "widget", "side-bar popular"],
                           rng.choice([plain(), f"<h3>{words(1, 3)}</h3>{links('ul')}"]))
    notice = lambda: wrap(rng.choice(["div", "div", "section", "dialog"]),
                          ["cookie-notice", "cookie-banner", "consent", "notice", "gdpr-popup", "alert", "modal"],
                          plain() + rng.choice(["", f"<button>{words(1, 2)}</button>"]))
    form = lambda: rng.choice(["{}", '<div class="newsletter">{}</div>']).format(
        f"<form{named('search', 'signup', 'login-form')}><label>{words(1, 4)}</label><input name=q><p>{words(1, 12)}</p>"
        f"<button>{words(1, 2)}</button></form>")

    def comments() -> str:
        tag = rng.choice(["div", "li", "article"])
        each = "".join(f'<{tag} class="{rng.choice(["comment", "reply", "comment-body"])}">{plain()}</{tag}>'
                       for _ in range(rng.randint(1, 5)))
        return wrap(rng.choice(["section", "div", "ol"]), ["comments", "comment-list", "discussion", "replies"],
                    f"<h3>{words(1, 3)}</h3>" + each)

    share = lambda: wrap("div", ["share-buttons", "social", "share"], links("ul"))
    m = f" {_KNOWN}"

    def part() -> str:
        size = rng.choice([(1, 3), (5, 40), (30, 120), (60, 300)])
        text = words(*size)
        if rng.random() < 0.2:
            text = f'{words(1, 20)} <a href="/x">{words(1, 4)}</a> {text}'
        return rng.choices([
            f"<p{m}>{text}</p>", f"<p{m}>{text}", f"<p{m}><b>{text}<br>", f"<h2{m}>{words(1, 8)}</h2>",
            f"<ul{m}>" + "".join(f"<li{m}>{words(1, 20)}</li>" for _ in range(rng.randint(1, 5))) + "</ul>",
            f"<blockquote{m}><p{m}>{text}</p></blockquote>", f"<pre{m}>{text}</pre>", f"<div{m}>{text}</div>",
            f"<section{m}><h3{m}>{words(1, 6)}</h3><p{m}>{text}</p></section>",
            f"<table{m}><tr{m}><td{m}>{words(1, 5)}</td><td{m}>{words(1, 9)}</td></tr></table>",
            f"<figure{m}><img src=a><figcaption{m}>{words(2, 12)}</figcaption></figure>",
        ], weights=[12, 3, 3, 3, 2, 1, 1, 1, 1, 1, 1])[0]

    body = [part() for _ in range(rng.choice([1, 1, 2, 4, 8, 14]))]
    for extra in (advert, share, comments, form, aside, footer, navigation):
        if rng.random() < 0.08:
            body.insert(len(body) if extra in (comments, footer, share) else rng.randint(0, len(body)), extra())
    title = f"<h1{m}>{words(1, 12)}</h1>" if rng.random() < 0.8 else ""
    if title and rng.random() < 0.15:
        title = f"<header{m}>{title}</header>"
    tag, names = rng.choice([("article", []), ("article", []), ("article", ["post", "hentry"]), ("main", []), ("main", ["content"]),
                             ("div", ["article-body", "post-content", "entry", "content", "main", "story-text"]), ("div", [])])
    article = f"<{tag}{m}{named(*names)}>{title}{''.join(body)}</{tag}>"
    if rng.random() < 0.3:
        after = rng.choice([comments, aside, share, advert])() if rng.random() < 0.4 else ""
        outer = rng.choice(["main", "div", "section"])
        article = f"<{outer}{m}{named('main', 'content', 'wrapper', 'container')}>{article}{after}</{outer}>"
    before = [f() for f in (notice, header, navigation, advert, form, aside) if rng.random() < 0.35]
    after = [f() for f in (aside, comments, advert, form, notice, navigation) if rng.random() < 0.3]
    after += [footer()] if rng.random() < 0.8 else []
    rng.shuffle(before)
    return f"<!DOCTYPE html><html><head><title>{words(1, 9)}</title></head><body{m}>{''.join(before)}{article}{''.join(after)}</body></html>"


@lru_cache(maxsize=1)
def train_extractor(pages: int = TRAINING_PAGES, seed: int = 11) -> BoostedTrees:
    """Boosted trees over the nodes of made-up pages; the same for the same arguments."""
    rng = random.Random(seed)
    read = [read_page(training_page(rng), _KNOWN) for _ in range(pages)]
    return fit_trees(np.vstack([node_features(p)[1:] for p in read]), np.array([m for p in read for m in p.marks[1:]], float), trees=30, rate=0.3)


def extract_text(source: str | None, model: BoostedTrees) -> str:
    """Main text of one page; null, empty and textless pages give an empty text."""
    page = read_page(source or "")
    return block_text(page, choose_nodes(page, model.log_odds(node_features(page))))


def main_text(source: Column, model: BoostedTrees) -> Column:
    """Main text of a column of HTML."""

    @F.arrow_udf("string")
    def extracted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            pages = [read_page(source.as_py() or "") for source in batch]
            texts = []
            for start in range(0, len(pages), 256):
                some = pages[start : start + 256]
                odds = model.log_odds(np.vstack([node_features(p) for p in some]))
                parts = np.split(odds, np.cumsum([len(p.tags) for p in some])[:-1])
                texts += [block_text(p, choose_nodes(p, o)) for p, o in zip(some, parts)]
            yield pa.array(texts, pa.string())

    return extracted(source)


def page_texts(pages: DataFrame) -> DataFrame:
    """Per page: page_id, url, text and n_chars (its code points)."""
    ship_package(pages.sparkSession)
    texts = pages.select("page_id", "url", main_text(F.col("html"), train_extractor()).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
