"""Extract the main text of web pages.

Pages are read into trees of block elements.  Boosted trees judge each element by its
subtree's text and links, its attribute tokens, its depth and its siblings.  Decoding
then picks the best consistent set of elements: one is kept only if its parent is, so no
ancestor contradicts a descendant.

The judge learns from pages composed here: text blocks of a few sampled pages are laid out
as articles among menus, adverts, comments and the like, in many styles of markup.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import boosting
from eventide.session import configure, read_table

TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>|(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*)>)""", re.S)
OPEN_COMMENT = re.compile(r"<!--.*\Z()()()", re.S)
INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br "
                   "math mi mn mo ms mrow mspace mtext msqrt mroot mfrac mstyle mpadded mphantom msub msup msubsup munder mover munderover semantics".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content isn't text of the page.
OPAQUE = frozenset("script style noscript template title textarea iframe svg annotation annotation-xml object select canvas audio video".split())
#: Open elements that a new one of these closes.
CLOSES = {t: frozenset({"p"}) for t in "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()} | {
    "li": frozenset({"li", "p"}), "dt": frozenset({"dt", "dd", "p"}), "dd": frozenset({"dt", "dd", "p"}),
    "tr": frozenset({"tr", "td", "th", "p"}), "td": frozenset({"td", "th", "p"}), "th": frozenset({"td", "th", "p"}),
}
#: Elements that the rule above never looks beyond.
SCOPE = frozenset("ul ol dl table div article section main aside td th body html".split())

TAG_GROUPS = [("p", "blockquote", "pre"), ("h1",), ("h2", "h3", "h4", "h5", "h6"), ("li", "dt", "dd"), ("ul", "ol", "dl"), ("article", "main"), ("div", "section"),
              ("nav", "menu"), ("header",), ("footer",), ("aside",), ("form", "fieldset", "button"), ("table", "tr", "td", "th", "tbody")]
#: Words in class, id and role attributes.
TOKEN_GROUPS = [
    "article content post entry story main body text page", "nav navbar navigation menu breadcrumb breadcrumbs toc pagination pager", "header masthead top logo branding",
    "footer bottom copyright legal colophon", "sidebar side aside widget rail related recommended more tags", "ad ads advert advertisement adsense sponsor sponsored promo promotion banner",
    "cookie cookies consent notice alert warning gdpr popup modal overlay hidden", "comment comments reply replies discussion disqus respond", "form login search signup subscribe newsletter share social follow",
]
TOKENS = {w: i for i, group in enumerate(TOKEN_GROUPS) for w in group.split()}
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORD = re.compile(r"[a-z]+")


@dataclass
class Page:
    """The block elements of a page in page order, and the text blocks among them."""

    tag: list[str] = field(default_factory=lambda: ["#page"])
    parent: list[int] = field(default_factory=lambda: [-1])
    attributes: list[str] = field(default_factory=lambda: [""])
    link_chars: list[int] = field(default_factory=lambda: [0])
    owner: list[int] = field(default_factory=list)
    text: list[str] = field(default_factory=list)


def _plain(parts: list[str]) -> str:
    """Text with character references decoded and white space as single spaces."""
    text = "".join(parts)
    if "&" in text:
        text = text.replace("&amp;", "&") if text.count("&") == text.count("&amp;") else html.unescape(text)
    return " ".join(text.split())


def parse(source: str) -> Page:
    """Read a page leniently: missing, stray and crossed end tags are allowed."""
    page, node, stack, links, at, parts = Page(), 0, [0], 0, 0, []
    n_open, last = Counter(), source.rfind(">")

    def end_block() -> None:
        if parts and (text := _plain(parts)):
            page.owner.append(stack[-1])
            page.text.append(text)
        parts.clear()

    def close(depth: int) -> None:
        n_open.subtract(page.tag[i] for i in stack[depth:])
        del stack[depth:]

    m = TAG.search(source) if last >= 0 else OPEN_COMMENT.search(source)
    while m:
        if m.start() > at:
            parts.append(piece := source[at:m.start()])
            if links:
                page.link_chars[stack[-1]] += len(piece)
        at, name = m.end(), (m[2] or "").lower()
        if name in OPAQUE:
            if not m[1] and not m[3].endswith("/"):
                end = re.compile(f"</{name}[^>]*>", re.I).search(source, at)
                at = end.end() if end else len(source)
        elif name in INLINE:
            if name == "a":
                links = int(not m[1])
            elif name == "br":
                parts.append(" ")
        elif name and m[1]:
            end_block()
            if n_open[name] > 0:
                close(next(i for i in range(len(stack) - 1, 0, -1) if page.tag[stack[i]] == name))
            links = 0
        elif name:
            end_block()
            closes = CLOSES.get(name, ())
            for i in range(len(stack) - 1, 0, -1):
                if not any(n_open[c] > 0 for c in closes):
                    break
                open_tag = page.tag[stack[i]]
                if open_tag in closes:
                    close(i)
                elif open_tag in SCOPE:
                    break
            links = 0
            node += 1
            page.tag.append(name)
            page.parent.append(stack[-1])
            page.attributes.append(m[3])
            page.link_chars.append(0)
            if name not in VOID:
                stack.append(node)
                n_open[name] += 1
        # Without another ">" there is no tag left, only an unclosed comment.
        m = TAG.search(source, at) if at <= last else OPEN_COMMENT.search(source, at)
    parts.append(source[at:])
    end_block()
    return page


GROUP_OF = {t: i for i, group in enumerate(TAG_GROUPS) for t in group}


def features(page: Page) -> np.ndarray:
    """A row for each element."""
    n, parent = len(page.tag), np.array(page.parent)
    own = np.zeros((n, 4))
    for owner, text in zip(page.owner, page.text):
        own[owner] += (len(text), 1, text.count(",") + text.count("."), text.count(" ") + 1)
    # Text, blocks, marks and words of the whole subtree, then links and elements.
    below = np.column_stack([own, page.link_chars, np.ones(n)]).tolist()
    for i in range(n - 1, 0, -1):
        up, row = below[parent[i]], below[i]
        for k in range(6):
            up[k] += row[k]
    below = np.array(below)
    depth, inherited = [0] * n, np.zeros((n, len(TOKEN_GROUPS) + len(TAG_GROUPS)))
    kinds = np.zeros_like(inherited)
    for i in range(1, n):
        depth[i] = depth[page.parent[i]] + 1
        if page.tag[i] in GROUP_OF:
            kinds[i, GROUP_OF[page.tag[i]]] = 1
        if page.attributes[i]:
            for value in ATTRIBUTE.findall(page.attributes[i]):
                for word in WORD.findall("".join(value).lower()):
                    if word in TOKENS:
                        kinds[i, len(TAG_GROUPS) + TOKENS[word]] = 1
        if page.parent[i]:
            inherited[i] = np.maximum(inherited[page.parent[i]], kinds[page.parent[i]])
    siblings = np.bincount(parent[1:], minlength=n)[parent]
    first = np.zeros(n)
    seen: dict[int, int] = {}
    for i in range(1, n):
        first[i] = seen[page.parent[i]] = seen.get(page.parent[i], -1) + 1
    chars, total = below[:, 0], max(1.0, below[0, 0])
    before = np.concatenate([[0], np.cumsum(own[:-1, 0])]) / total
    return np.column_stack([
        np.log1p(chars), chars / total, chars / np.maximum(1, below[parent, 0]), below[:, 4] / np.maximum(1, chars), chars / below[:, 5], chars / np.maximum(1, below[:, 1]),
        below[:, 2] / np.maximum(1, below[:, 3]), depth, siblings, first / np.maximum(1, siblings), before, kinds, inherited,
    ])


def decode(page: Page, log_odds: np.ndarray) -> list[str]:
    """The text blocks of the best set of elements in which every kept element's parent is kept."""
    gain = log_odds.tolist()
    for i in range(len(gain) - 1, 0, -1):
        if gain[i] > 0:
            gain[page.parent[i]] += gain[i]
    keep = [True] * len(gain)
    for i in range(1, len(gain)):
        keep[i] = keep[page.parent[i]] and gain[i] > 0
    return [t for o, t in zip(page.owner, page.text) if keep[o]]


def main_text(sources: list[str | None], judge: boosting.Trees) -> list[str]:
    """The main text of each page, blocks separated by an empty line.  Null is an empty page."""
    out = []
    for at in range(0, len(sources), 256):
        pages = [parse(s or "") for s in sources[at:at + 256]]
        tables = [features(p) for p in pages]
        odds = np.split(judge.log_odds(np.vstack(tables)), np.cumsum([len(t) for t in tables])[:-1])
        out += ["\n\n".join(decode(p, o)) for p, o in zip(pages, odds)]
    return out


def compose(rng: np.random.Generator, blocks: list[str], others: list[str]) -> tuple[str, set[str]]:
    """A made-up page layout around ``blocks``, with furniture texts from ``others``."""
    pick = lambda items: items[rng.integers(len(items))]
    chance = lambda p: rng.random() < p
    say = lambda words: html.escape(" ".join(pick(others).split()[:words]) or "-")

    def element(tags: str, tokens: str, inner: str) -> str:
        tokens = pick(tokens.split()) if chance(0.85) else ""
        attribute = f' {pick(["class", "id"])}="{tokens}{pick(["", "", "-box", " wide", "-1"])}"' if tokens else ""
        tag = pick(tags.split())
        return f"<{tag}{attribute}>{inner}</{tag}>"

    links = lambda n: "".join(f'<li><a href="/">{say(2)}</a></li>' for _ in range(n))
    menu = lambda: element("nav nav div", TOKEN_GROUPS[1], f"<ul>{links(rng.integers(2, 9))}</ul>")
    furniture = [
        menu, lambda: element("header div", TOKEN_GROUPS[2], f"<div>{say(4)}</div>"), lambda: element("aside div", TOKEN_GROUPS[4], f"<h3>{say(2)}</h3><p>{say(30)}</p><ul>{links(4)}</ul>"),
        lambda: element("div aside", TOKEN_GROUPS[5], pick([say(12), f"<p>{say(25)}</p>"])), lambda: element("div section", TOKEN_GROUPS[6], f"<p>{say(25)}</p><button>{say(1)}</button>"),
        lambda: element("form", TOKEN_GROUPS[8], f"<p>{say(8)}</p><label>{say(2)}</label><input><button>{say(1)}</button>"),
    ]
    comments = lambda: element("section div", TOKEN_GROUPS[7], f"<h3>{say(2)}</h3>" + "".join(element("div li article", "comment reply comments", f"<p>{say(60)}</p>") for _ in range(rng.integers(1, 6))))
    footer = lambda: element("footer footer div", TOKEN_GROUPS[3], pick([say(12), f"<p>{say(12)}</p><ul>{links(3)}</ul>"]))
    body = [f"<h1>{html.escape(blocks[0])}</h1>"]
    for b in blocks[1:]:
        body.append(f"<{(t := pick(['p', 'p', 'p', 'p', 'p', 'p', 'h2', 'li', 'blockquote', 'div']))}>{html.escape(b)}</{t}>")
        if chance(0.06):
            body.append(pick(furniture)())
    tail = [comments()] if chance(0.4) else []
    article = element("article article main div div section", TOKEN_GROUPS[0], "".join(body + tail * chance(0.5)))
    if "".join(tail) in article:
        tail = []
    for _ in range(rng.integers(0, 3)):
        article = element("div main section", "wrap container row content page", article + "".join(pick(furniture)() for _ in range(rng.integers(0, 2))))
    above, below = [pick(furniture)() for _ in range(rng.integers(0, 4))], [pick(furniture)() for _ in range(rng.integers(0, 3))]
    page = "".join([*above, article, *tail, *below, footer() * chance(0.8)])
    return f"<html><head><title>{say(5)}</title></head><body>{page}</body></html>", {" ".join(b.split()) for b in blocks}


def train(sources: list[str], layouts: int = 900, seed: int = 5) -> boosting.Trees:
    """A judge trained on made-up layouts of the text blocks of ``sources``."""
    rng = np.random.default_rng(seed)
    texts = [t for s in sources for t in parse(s).text] or ["text"]
    rows, labels = [], []
    for _ in range(layouts):
        # Half of the articles are short, and so are a third of the blocks.
        size = rng.integers(1, 14 if rng.random() < 0.5 else 4)
        blocks = [" ".join(texts[i].split()[:rng.integers(2, 12) if rng.random() < 0.3 else None]) + f" {n}" for n, i in enumerate(rng.integers(len(texts), size=size))]
        source, wanted = compose(rng, blocks, texts)
        page = parse(source)
        label = np.zeros(len(page.tag))
        label[[o for o, t in zip(page.owner, page.text) if t in wanted]] = 1
        for i in range(len(label) - 1, 0, -1):
            label[page.parent[i]] = max(label[page.parent[i]], label[i])
        rows.append(features(page))
        labels.append(label)
    return boosting.fit(np.vstack(rows), np.concatenate(labels))


def fit(pages: DataFrame, max_pages: int = 200, html_col: str = "html") -> boosting.Trees:
    """A judge for ``pages``, with text blocks from about ``max_pages`` of them at most."""
    n = pages.count()
    draw = F.pmod(F.xxhash64(html_col, F.lit(4)), F.lit(1_000_003)) / 1_000_003
    sample = pages.where(F.col(html_col).isNotNull() & (draw < max_pages / max(1, n))).select(html_col).distinct()
    return train(sorted(r[0] for r in sample.collect()))


def extracted_text(source: Column, judge: boosting.Trees) -> Column:
    """The main text of a column of pages."""
    return F.pandas_udf(lambda sources: pd.Series(main_text(sources.tolist(), judge)), "string")(source)


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    configure(spark)
    pages = read_table(spark, data_dir, "pages")
    found = pages.select("page_id", "url", extracted_text(F.col("html"), fit(pages)).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
