"""Extract the main text of web pages with boosted trees over their element tree.

Every block element becomes a row of numbers: its tag, the words in its class, id and role,
the same for its ancestors, how dense its text and links are, its depth and its place among
its siblings. The trees estimate how likely an element belongs to the article. A page is
then decided as a whole: dropping an element drops all inside it, and of all choices that
respect this, the one with the best sum of log odds is taken. Text that stands directly in
the body is judged the same way: each run of it between blocks counts as an element.

The trees are trained on pages built here from common layouts, whose parts are known.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.llm import boosting
from countwise.sources.tables import read_table

TRAINING_PAGES = 400
LOOSE_SHARE = 4  # one page in so many is added whose article has no element of its own

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|title|textarea|svg)\b.*?(?:</(?P=raw)\s*>|\Z)"
    # A tag that never ends takes the rest of the page with it, so each character is read once.
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attrs>(?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*')|=)*+)(?:>|\Z)"
    r"|<[!?][^>]*+(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"\b(class|id|role|part)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|(\S+))", re.IGNORECASE)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none", re.IGNORECASE)

_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# Tags that start a new block of text, in the groups that the trees tell apart.
_GROUPS = [
    ("html", "body"), ("article",), ("main",), ("section",), ("div",), ("p",), _HEADINGS,
    ("ul", "ol", "dl"), ("li", "dt", "dd"), ("table", "thead", "tbody", "tfoot", "tr", "td", "th", "caption"),
    ("blockquote", "pre", "figure", "figcaption", "address", "details", "summary", "hr"), ("nav", "menu"),
    ("header",), ("footer",), ("aside", "dialog"),
    ("form", "fieldset", "select", "option", "button", "label", "legend"),
]
_GROUP = {tag: k for k, tags in enumerate(_GROUPS) for tag in tags}
_LEAVES = {"p", "li", "dt", "dd", "td", "th", "tr", "option", *_HEADINGS}
_VOID = {"hr", "br", "img", "input", "meta", "link", "wbr", "source", "col", "area", "base", "embed"}
# Words in attributes that name a part of a page which isn't the article, or which is.
_ASIDE = re.compile(
    r"(?:^|[\W_])(?:nav|navbar|navigation|menu|breadcrumbs?|footer|header|masthead|banner|sidebar|aside|"
    r"ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|notice|alert|popup|modal|newsletter|subscribe|"
    r"signup|login|search|form|share|sharing|social|related|recommended|comments?|comment\w*|replies|disqus|"
    r"discussion|widget|toolbar|copyright|legal|contentinfo|complementary)(?=$|[\W_])", re.IGNORECASE)
_MAIN = re.compile(
    r"(?:^|[\W_])(?:article|content|main|post|entry|story|text|body|page)(?=$|[\W_])", re.IGNORECASE)


@dataclass
class Element:
    parent: int
    group: int
    depth: int
    place: int  # among its siblings
    aside: bool
    main: bool
    label: str | None
    children: int = 0
    own: int = 0  # characters directly inside
    links: int = 0
    stops: int = 0


@dataclass
class Page:
    elements: list[Element] = field(default_factory=list)
    texts: list[tuple[int, str]] = field(default_factory=list)  # element, block of text


def parse(source: str) -> Page:
    """Block elements in page order and the blocks of text in them. Markup may be broken:
    open elements end where their parent does, and paragraphs and items where the next starts."""
    page = Page([Element(-1, 0, 0, 0, False, False, None)])
    stack = [("html", 0)]
    pieces: list[str] = []
    in_link, done = 0, 0
    loose_label = None

    def close_block() -> None:
        nonlocal loose_label
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            at, root = stack[-1][1], page.elements[0]
            if at == 0:
                at = len(page.elements)
                page.elements.append(
                    Element(0, 0, 1, root.children, False, False, loose_label, links=root.links)
                )
                root.children += 1
                root.links, loose_label = 0, None
            page.texts.append((at, text))
            element = page.elements[at]
            element.own += len(text)
            element.stops += text.count(".") + text.count(",")

    def add(text: str) -> None:
        if text:
            pieces.append(text)
            if in_link:
                page.elements[stack[-1][1]].links += len(text)

    for token in _TOKEN.finditer(source):
        add(source[done : token.start()])
        done = token.end()
        tag = (token["tag"] or "").lower()
        if tag == "a":
            in_link = 0 if token["end"] else 1
        elif tag == "br":
            pieces.append(" ")
        elif tag == "span" and len(stack) == 1 and token["attrs"]:
            loose_label = next((x[2] for x in _ATTRIBUTE.finditer(token["attrs"]) if x[1] == "part"), loose_label)
        if tag not in _GROUP or tag in ("html", "body"):
            continue
        close_block()
        if token["end"]:
            if any(tag == name for name, _ in stack[1:]):
                while stack.pop()[0] != tag:
                    pass
            continue
        if stack[-1][0] == "p" or (tag in _LEAVES and stack[-1][0] == tag):
            stack.pop()
        parent = stack[-1][1]
        named, label = "", None
        if token["attrs"]:
            for found in _ATTRIBUTE.finditer(token["attrs"]):
                value = found[2] or found[3] or found[4] or ""
                if found[1].lower() == "part":
                    label = value
                else:
                    named += " " + value
        hidden = bool(token["attrs"] and _HIDDEN.search(token["attrs"]))
        above = page.elements[parent]
        element = Element(
            parent, _GROUP[tag], above.depth + 1, above.children,
            hidden or bool(_ASIDE.search(named)), bool(_MAIN.search(named)), label,
        )
        above.children += 1
        page.elements.append(element)
        if tag not in _VOID:
            stack.append((tag, len(page.elements) - 1))
    add(source[done:])
    close_block()
    return page


def features(page: Page) -> np.ndarray:
    """One row per element; sums run over its whole subtree."""
    elements = page.elements
    n = len(elements)
    sums = np.array([[e.own, e.links, e.stops, 1] for e in elements], float)
    for k in range(n - 1, 0, -1):  # children stand after their parents
        sums[elements[k].parent] += sums[k]
    rows = np.zeros((n, 14 + 2 * len(_GROUPS)), np.float32)
    for k, e in enumerate(elements):
        row = rows[k]
        chars, links, stops, inside = sums[k]
        siblings = elements[e.parent].children if k else 1
        row[:14] = (
            e.aside, e.main, 0, 0, e.depth, e.place / siblings, siblings, np.log1p(chars), np.log1p(e.own),
            links / (chars + 1), stops / (chars + 1), np.log1p(chars / inside), chars / (sums[0, 0] + 1), inside,
        )
        row[14 + e.group] = 1
        if k:  # what its ancestors are
            above = rows[e.parent]
            row[2:4] = np.maximum(above[:2], above[2:4])
            row[14 + len(_GROUPS) :] = np.maximum(above[14 + len(_GROUPS) :], above[14 : 14 + len(_GROUPS)])
    return rows


def chosen_text(page: Page, score: np.ndarray) -> str:
    """The blocks of the best consistent choice of elements, joined by empty lines."""
    odds = np.log(np.clip(score, 1e-6, 1 - 1e-6) / np.clip(1 - score, 1e-6, 1))
    odds[0] = 0
    best = odds.copy()
    for k in range(len(best) - 1, 0, -1):
        if best[k] > 0:
            best[page.elements[k].parent] += best[k]
    kept = best > 0
    kept[0] = True
    for k in range(1, len(kept)):
        kept[k] &= kept[page.elements[k].parent]
    plain = not any(e.group for e in page.elements)  # no block at all
    return "\n\n".join(text for k, text in page.texts if kept[k] or plain)


def _training_page(rng: random.Random, loose: bool = False) -> str:
    """A made-up page; `part="keep"` and `part="drop"` mark what a reader would say. The
    article of a `loose` one stands directly in the body."""

    def words(low: int, high: int) -> str:
        text = " ".join("x" * rng.randint(2, 9) for _ in range(rng.randint(low, high)))
        return text + rng.choice([".", ".", ", xx.", ""])

    def links(n: int) -> str:
        return "<ul>" + "".join(f'<li><a href="#">{words(1, 3)}</a></li>' for _ in range(n)) + "</ul>"

    def box(tags: str, names: str, inner: str, part: str) -> str:
        tag, name = rng.choice(tags.split()), rng.choice(names.split())
        plain = tag != "div" and tag != "section" and rng.random() < 0.5
        named = "" if plain else f' {rng.choice(["class", "id"])}="{name}"'
        return f'<{tag}{named} part="{part}">{inner}</{tag}>'

    def prose(n: int) -> str:
        return "".join(f"<p>{words(2, 60)}</p>" for _ in range(n))

    body = "".join(
        rng.choice([f"<p>{words(1, 80)}</p>"] * 8 + [
            f"<h2>{words(2, 7)}</h2>", f"<ul><li>{words(3, 20)}</li><li>{words(3, 20)}</li></ul>",
            f"<blockquote><p>{words(5, 30)}</p></blockquote>", f"<p><b>{words(2, 30)}<br>",
            f"<table><tr><td>{words(1, 4)}</td><td>{words(1, 4)}</td></tr></table>",
            f'<p>{words(5, 30)} <a href="#">{words(1, 4)}</a> {words(2, 20)}</p>',
        ]) for _ in range(rng.randint(1, 14))
    )
    title = rng.choice([f"<h1>{words(2, 20)}</h1>"] * 3 + [f"<header><h1>{words(2, 12)}</h1></header>", ""])
    inner = rng.random() < 0.25 and box("div", "share social-links related promo ad", links(3), "drop") or ""
    article = box("article article main div section", "article content post entry-content story main-text", title + body + inner, "keep")
    comments = "".join(f'<div class="comment"><p>{words(3, 50)}</p></div>' for _ in range(rng.randint(1, 5)))
    around = [
        box("nav nav div", "nav menu main-menu navbar breadcrumb", links(rng.randint(2, 9)), "drop"),
        box("header div", "header site-header masthead banner", f"<h1>{words(1, 4)}</h1>" + prose(rng.randint(0, 1)), "drop"),
        box("div div aside", "ad ads advert sponsored promo", words(3, 40), "drop"),
        box("div div section", "cookie-notice notice consent alert newsletter popup", prose(1) + "<button>xx</button>", "drop"),
        box("aside div", "sidebar widget related recommended", f"<h3>{words(1, 3)}</h3>" + rng.choice([links(4), prose(2)]), "drop"),
    ]
    behind = [
        box("form form div", "search-form login subscribe signup-form", f"<label>{words(1, 4)}</label><button>xx</button>", "drop"),
        box("section div div", "comments comment-list replies discussion", f"<h3>{words(1, 3)}</h3>" + comments, "drop"),
        box("footer footer div", "footer site-footer copyright legal", "&copy; " + words(2, 30) + rng.choice(["", links(3)]), "drop"),
        rng.choice(around),
    ]
    if loose:
        article = "".join(
            f'<span part="keep">{"<br><br>".join(words(2, 80) for _ in range(rng.randint(1, 6)))}</span>'
            + rng.choice(["", f'<p part="keep">{words(2, 60)}</p>', f'<h2 part="keep">{words(2, 7)}</h2>'])
            for _ in range(rng.randint(1, 4))
        )
        bar = " | ".join(f'<a href="#">{words(1, 3)}</a>' for _ in range(rng.randint(2, 8)))
        around.append(f'<span part="drop">{bar}</span><hr part="drop">')
        behind.append(f'<hr part="drop"><span part="drop">{rng.choice([bar, "&copy; " + words(1, 6)])}</span>')
    parts = [x for x in around if rng.random() < 0.5] + [article] + [x for x in behind if rng.random() < 0.6]
    page = "".join(parts)
    return f"<html><body>{page if loose or rng.random() < 0.6 else f'<div class=wrapper>{page}</div>'}</body></html>"


@cache
def trained_trees(pages: int = TRAINING_PAGES, seed: int = 5) -> boosting.Forest:
    """Trees fitted on made-up pages, the same in every process."""
    rng = random.Random(seed)
    rows, target = [], []
    for k in range(pages + pages // LOOSE_SHARE):
        page = parse(_training_page(rng, loose=k >= pages))
        keep = [True]
        for e in page.elements[1:]:
            keep.append(keep[e.parent] if e.label is None else e.label == "keep")
        holds = {e.parent for e in page.elements if e.label == "keep"}  # wrappers stay as well
        known = [k for k in range(1, len(keep)) if k not in holds]
        rows.append(features(page)[known])
        target.append(np.array(keep, float)[known])
    return boosting.train(np.concatenate(rows), np.concatenate(target), trees=50, depth=5)


def extract_main_text(
    pages: DataFrame, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")
) -> DataFrame:
    """The article of every page, without navigation, headers, footers, sidebars, notices,
    adverts, forms, scripts and comments.

    Returns a row per input row: the columns named in `keep`, and text. Blocks stand in page
    order with an empty line between them; white space inside a block is one space and
    character references are decoded. A null or empty page, or one without an article, gives
    an empty text. A page that is plain text is returned whole.
    """
    forest = pages.sparkSession.sparkContext.broadcast(trained_trees())
    names = [f"_{k}" for k in range(len(keep))]
    rows = pages.select(*(F.col(c).alias(n) for c, n in zip(keep, names, strict=True)), F.col(html_col).alias("html"))
    schema = ", ".join(f"{n} {rows.schema[n].dataType.simpleString()}" for n in names) + ", text string"

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                parsed = [parse(x or "") for x in batch.column(len(names)).to_pylist()]
                table = [features(page) for page in parsed]
                cuts = np.cumsum([len(t) for t in table])[:-1]
                scores = np.split(forest.value.predict(np.concatenate(table)), cuts)
                found = [chosen_text(p, s) for p, s in zip(parsed, scores, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[: len(names)], pa.array(found, pa.string())], names=[*names, "text"]
                )

    return rows.mapInArrow(texts, schema).select(
        *(F.col(n).alias(c) for c, n in zip(keep, names, strict=True)), "text"
    )


def main_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each web page with its length in characters."""
    texts = extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
