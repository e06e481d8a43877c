"""Main text of web pages, found by the text ratios of their tag paths."""

from __future__ import annotations

import dataclasses
import html
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>""", re.S)
ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role|hidden|style)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
#: Elements whose content is code or data, read up to their own end tag.
RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var"}
#: Elements whose text is not part of the page as shown.
UNSEEN = {"button", "select", "menu", "noscript", "template", "svg", "head", "dialog", "object", "canvas", "audio",
          "video", "math", *RAW}
#: Elements that stand beside an article, unless they hold the page's content.
APART = {"nav", "footer", "aside", "form"}
#: Words in class, id or role that say the same of other elements.
APART_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|footnav|hidden|legal|login|"
    r"masthead|menu|modal|nav\w*|newsletter|notice|pagination|popup|promo\w*|related|share|sharing|sidebar|signup|social|"
    r"sponsor\w*|subscribe|tags|toolbar|widget|contentinfo|complementary|navigation|search)(?:$|[\s_-])", re.I)
PUNCTUATION = re.compile(r"[.,;:!?…。，、！？¿¡]")
#: Elements that a new one of the key's kind ends, up to the nearest container.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = {"div", "section", "article", "main", "body", "ul", "ol", "dl", "table", "blockquote", "td", "th", "aside",
              "nav", "header", "footer", "form", "figure"}
#: Elements that are a part of a text and never all of it.
PARTS = {"p", "ul", "ol", "dl", "li", "dt", "dd", "blockquote", "pre", "figure", "h1", "h2", "h3", "h4", "h5", "h6"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Share of the content's text that the element taken as the article holds at least.
NEARLY_ALL = 0.9
#: An element that seems apart holds the page's content if the text beside it is less than this share of its own.
LITTLE = 0.25


@dataclasses.dataclass
class Block:
    """Text between two block-level tags: its elements from the root on, as numbers and as a path of names."""

    text: str
    elements: tuple[int, ...]
    path: str


def _is_unseen(tag: str, attributes: str) -> bool:
    return tag in UNSEEN or tag not in {"html", "body", "article", "main"} and any(
        name.lower() == "hidden" or name.lower() == "style" and re.search(r"display\s*:\s*none", a or b or c, re.I)
        for name, a, b, c in ATTRIBUTE.findall(attributes))


def _is_apart(tag: str, attributes: str, open_tags: list[str]) -> bool:
    if tag in APART or tag == "header" and not {"article", "main"} & set(open_tags):
        return True
    return tag not in {"html", "body", "article", "main"} and any(
        name.lower() not in {"hidden", "style"} and APART_NAMES.search(a or b or c)
        for name, a, b, c in ATTRIBUTE.findall(attributes))


def _text_sizes(found: list[Block]) -> dict[int, int]:
    sizes: dict[int, int] = defaultdict(int)
    for b in found:
        for element in b.elements:
            sizes[element] += len(b.text)
    return sizes


def _without_apart(found: list[Block], apart: set[int]) -> list[Block]:
    """The blocks outside the elements ``apart``, of which those that hold the page's content don't count.

    These are the ones around the longest ``main`` or ``article`` element. On a
    page without such an element, they are those with over half of the text and
    little beside them.
    """
    marked = [apart.intersection(b.elements) for b in found]
    if not any(marked):
        return found
    sizes = _text_sizes(found)
    around = {e: (tag, b.elements[:k]) for b in found
              for k, (e, tag) in enumerate(zip(b.elements, b.path.split("/"), strict=True)) if e in apart
              or tag in {"article", "main"}}
    named = [e for e, (tag, _) in around.items() if tag in {"article", "main"}]
    if named:
        holding = set(around[max(named, key=lambda e: (around[e][0] == "main", sizes[e]))][1])
    else:
        total, holding = sum(len(b.text) for b in found), set()
        for e in sorted(apart & sizes.keys()):
            if sizes[e] > 0.5 * total:
                beside = sum(len(b.text) for b, m in zip(found, marked, strict=True)
                             if e not in b.elements and m <= holding)
                if beside < LITTLE * sizes[e]:
                    holding.add(e)
    return [b for b, m in zip(found, marked, strict=True) if m <= holding]


def blocks(page: str) -> list[Block]:
    """The page's blocks of text in order, without elements that are apart from its content."""
    out: list[Block] = []
    stack: list[tuple[str, int, bool]] = []  # name, number, whether it or an element around it is unseen
    apart: set[int] = set()
    held: list[str] = []
    count = at = 0

    def close() -> None:
        text = " ".join(html.unescape("".join(held)).split())
        held.clear()
        if text:
            out.append(Block(text, tuple(n for _, n, _ in stack), "/".join(t for t, _, _ in stack)))

    while at < len(page):
        found = TOKEN.search(page, at)
        end = found.start() if found else len(page)
        if end > at and not (stack and stack[-1][2]):
            rest = page[at:end]
            # a tag that the end of the page cuts off is markup, not text
            held.append(re.sub(r"<[/!?a-zA-Z][^>]*\Z", "", rest) if not found else rest)
        if not found:
            break
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if tag == "br":
            held.append("\n")
        if tag in INLINE or tag in EMPTY and tag != "hr":
            hidden = not found[1] and tag in INLINE and found[3] and (
                _is_unseen(tag, found[3]) or _is_apart(tag, found[3], []))
            if not hidden:
                continue
            # an inline element that is apart ends where its own end tag stands
            finish = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = finish.end() if finish else at
            continue
        close()
        names = [t for t, _, _ in stack]
        if found[1]:
            if tag in names:
                del stack[len(names) - 1 - names[::-1].index(tag) :]
            continue
        if tag in RAW:
            finish = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = finish.end() if finish else len(page)
            continue
        if tag == "hr" or found[3].endswith("/") and tag in {"svg", "path"}:
            continue
        if tag == "body" and "head" in names:
            del stack[names.index("head") :]
        elif "p" in names and not set(names[len(names) - names[::-1].index("p") :]) & CONTAINERS:
            del stack[len(names) - 1 - names[::-1].index("p") :]  # any block ends an open paragraph
        elif tag in ENDED_BY:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] in ENDED_BY[tag]:
                    del stack[k:]
                    break
                if stack[k][0] in CONTAINERS:
                    break
        count += 1
        around = bool(stack and stack[-1][2])
        if _is_apart(tag, found[3], [t for t, _, _ in stack]):
            apart.add(count)
        stack.append((tag, count, around or _is_unseen(tag, found[3])))
    close()
    return _without_apart(out, apart)


def content(found: list[Block]) -> list[Block]:
    """The blocks of the page's main content.

    Every tag path gets its text length and punctuation marks per block. The
    ratios are smoothed over neighbouring blocks, fused by multiplication, and
    blocks on paths above the mean are content. The smallest element that holds
    nearly all of their text, or the ``article`` or ``main`` element around it,
    is the article: headings and short paragraphs in it belong to it whatever
    their own ratios, and so do headings right before it. Content elsewhere
    stays if its path is above the mean without its neighbours, too.
    """
    if len(found) < 2:
        return found
    sizes, marks = np.array([[len(b.text), len(PUNCTUATION.findall(b.text)) + 1] for b in found], float).T
    by_path: dict[str, list[int]] = defaultdict(list)
    for i, b in enumerate(found):
        by_path[b.path].append(i)
    ratios = np.zeros((2, len(found)))
    for members in by_path.values():
        ratios[:, members] = [[sizes[members].mean()], [marks[members].mean()]]
    weights = np.array([1, 2, 4, 2, 1]) / 10
    smooth = [np.convolve(np.pad(r, 2, mode="edge"), weights, "valid") for r in ratios]
    fused = smooth[0] * smooth[1]
    strength = np.array([fused[by_path[b.path]].mean() for b in found])
    chosen = strength >= strength.mean()
    total = sizes[chosen].sum()
    held = _text_sizes([b for b, use in zip(found, chosen, strict=True) if use])
    most = [e for e, size in held.items() if size >= NEARLY_ALL * total]
    strong = chosen & (ratios[0] * ratios[1] >= strength.mean())
    if not most:
        return [b for b, use in zip(found, chosen, strict=True) if use]
    # elements are numbered as they open, so the last of those that hold most text is the innermost
    article = max(most)
    inner = next(b for b in found if article in b.elements)
    k = inner.elements.index(article)
    tags = inner.path.split("/")[: k + 1]
    if k and sum(article in b.elements for b in found) == 1:  # a single long paragraph: its siblings belong to it
        k -= 1
    while k and tags[k] in PARTS:
        k -= 1
    k = next((tags.index(t) for t in ("article", "main") if t in tags[: k + 1]), k)
    article, parent = inner.elements[k], inner.elements[k - 1] if k else None
    first = next(i for i, b in enumerate(found) if article in b.elements)
    return [b for i, (b, use) in enumerate(zip(found, strong, strict=True)) if use or article in b.elements
            or i < first and b.path.split("/")[-1] in HEADINGS and parent in b.elements[-2:-1]]


def main_text(page: str | None) -> str:
    return "\n".join(b.text for b in content(blocks(page or "")))


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """The main text of each page.

    Returns the input's columns except the page itself, as a struct ``row``, and
    ``text``: the article without menus, headers, footers, sidebars, notices,
    adverts, forms, scripts, styles, markup and comments. Character references
    are decoded, white space in a block becomes one space, and blocks are joined
    by a line feed. NULL and empty pages give an empty text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(p) for p in batch.column("page").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    rows = pages.select(F.struct(*(F.col(f"`{c}`") for c in pages.columns if c != html_col)).alias("row"),
                        F.col(html_col).alias("page"))
    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, text string")
