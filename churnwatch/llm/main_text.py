"""Main text of web pages by the text that each tag path carries."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

#: Elements whose text is never shown as content.
HIDDEN = frozenset("annotation annotation-xml head script style noscript template iframe object svg canvas audio video select textarea button".split())

#: Elements with content of another language, in which every tag stands in the line.
FOREIGN = frozenset(("math", "svg"))

#: Elements that hold no article text.
BOILERPLATE = frozenset("nav footer aside menu dialog".split())

#: Words in an element's class, id or role that hint that it is no part of the article.
LABELS = frozenset("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs byline comment comments
    complementary contentinfo cookie cookies consent disqus dialog discussion footer header masthead menu nav
    navbar navigation newsletter notice notices pager pagination popup promo promoted promotion recommended related reply
    replies respond search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget""".split())

#: Labels of readers' comments, which may well be longer than the article.
READERS = frozenset("comment comments discussion disqus replies reply respond".split())

#: What the score of a path is multiplied by if labels speak against it.
LABELLED = 0.01

#: First and last words of class names that tell a state or topic, as in ``has-sidebar``.
STATES = frozenset("has no with without category tag".split()), frozenset("open closed enabled disabled".split())

#: Words of class names that stand for an article on pages without such an element.
ARTICLE = frozenset("article entry hentry post story".split())

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

#: Elements that stand in the line of text around them.
INLINE = frozenset("""a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label map mark meter output picture
    progress q rb rp rt rtc ruby s samp slot small source span strike strong sub sup time tt u var wbr""".split()) | HIDDEN - {"head"} | FOREIGN

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
_LABEL = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_ARTICLE = re.compile(r"<(?:article|main)[\s>]", re.I)
_WORD = re.compile(r"[a-z]+")
_RAW_END = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in ("script", "style", "textarea", "title", "noscript", "iframe")}
_SENTENCE = re.compile(r"[.!?…。！？][\"'”’»)]*$")
_PUNCTUATION = re.compile(r"[.,;:!?…。、！？]")


class Block(NamedTuple):
    """A run of text between the tags of two blocks."""

    path: tuple[str, ...]  # tags with the words of their labels
    text: str
    plain: int  # characters outside links; all of a heading
    article: bool  # inside an article or main element
    labelled: tuple[tuple[int, frozenset[str]], ...]  # number and LABELS of the elements around it that have any


class Element(NamedTuple):
    tag: str
    name: str
    dropped: bool
    article: bool
    own: bool  # a header in here is the article's
    labels: frozenset[str]
    number: int = 0  # tells labelled elements of a page apart


@lru_cache(4096)
def _element(tag: str, attributes: str, in_article: bool, in_own: bool) -> Element:
    """The element that a start tag opens inside one with these properties."""
    names = [_WORD.findall(name) for m in _LABEL.finditer(attributes) for name in (m[1] or m[2] or m[3] or "").lower().split()]
    name = ".".join([tag, *(w for words in names for w in words)])
    if tag in ("html", "body"):
        return Element(tag, name, False, False, False, frozenset())
    words = {w for n in names if n and n[0] not in STATES[0] and n[-1] not in STATES[1] for w in n}
    article = in_article or tag in ("article", "main")
    own = article or in_own or bool(ARTICLE & words)
    labels = LABELS & words | {tag} & {"form", "header"}
    if own:
        labels -= {"header"}
    # an article within another one may be a reader's comment
    if tag == "main" or tag in HEADINGS or tag == "header" and own or tag == "article" and not in_article:
        labels = frozenset()
    return Element(tag, name, tag in BOILERPLATE, article, own, frozenset(labels))


def blocks(page: str) -> list[Block]:
    """Blocks of a page in order, without those in boilerplate elements. Missing
    end tags are tolerated."""
    found: list[Block] = []
    path: list[Element] = []
    parts: list[str] = []
    hidden = foreign = links = linked = 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        parts.clear()
        if text and not any(p.dropped for p in path):
            plain = len(text) if any(p.tag in HEADINGS for p in path) else max(0, len(text) - linked)
            found.append(Block(tuple(p.name for p in path if p.tag not in INLINE), text, plain, bool(path) and path[-1].article,
                               tuple((p.number, p.labels) for p in path if p.labels)))
        linked = 0

    def leave(count: int) -> None:
        nonlocal hidden, foreign, links
        for p in path[count:]:
            hidden -= p.tag in HIDDEN
            foreign -= p.tag in FOREIGN
            links -= p.tag == "a"
        del path[count:]

    at = 0
    while at < len(page):
        match = _MARKUP.search(page, at)
        if not hidden:
            parts.append(html.unescape(page[at:match.start() if match else len(page)]))
            linked += len(parts[-1]) if links else 0
        if not match:
            break
        at = match.end()
        closing, tag, rest = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "br":
            parts.append(" ")
            continue
        inline = tag in INLINE or hidden or foreign
        if not inline:
            close_block()
        if closing:
            depth = max((i for i, p in enumerate(path) if p.tag == tag), default=None)
            # an inline end tag never closes the block around it
            if depth is not None and (tag not in INLINE or tag in HIDDEN | FOREIGN or all(p.tag in INLINE for p in path[depth:])):
                leave(depth)
            continue
        if tag in VOID or rest.endswith("/") and (foreign or tag in FOREIGN):
            continue
        if not inline:  # an open paragraph or item ends where the next block of its kind begins
            if tag in ("li", "dt", "dd", "tr", "td", "th", "option"):
                stop = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "option": ("select",)}.get(tag, ("table",))
                last = max((i for i, p in enumerate(path) if p.tag in stop), default=-1)
                own = next((i for i in range(last + 1, len(path)) if path[i].tag == tag or {path[i].tag, tag} == {"dt", "dd"}), None)
                if own is not None:
                    leave(own)
            elif (own := next((i for i, p in enumerate(path) if p.tag == "p"), None)) is not None:
                leave(own)
        element = _element(tag, rest, bool(path) and path[-1].article, bool(path) and path[-1].own)
        path.append(element._replace(number=at) if element.labels else element)
        links += tag == "a"
        hidden += tag in HIDDEN
        foreign += tag in FOREIGN
        if tag in _RAW_END:
            end = _RAW_END[tag].search(page, at)
            at = end.start() if end else len(page)
            hidden += tag not in HIDDEN and not end
    close_block()
    return found


def _doubtful(found: list[Block], page: str) -> list[bool]:
    """Whether labels speak against each block.

    An element around most of the text is the article's own, whatever its class.
    So are elements with one label that hold most of it together, as on pages
    built of widgets. On pages with an article element, both must hold most of the
    text in there too. Links don't count as text, so that large menus stay labelled.
    """
    if not any(b.labelled for b in found):
        return [False] * len(found)
    total, within = sum(b.plain for b in found), sum(b.plain for b in found if b.article)
    named = within or _ARTICLE.search(page)

    def most(held: dict) -> set:
        return {k for k, (all_text, inside) in held.items() if 2 * all_text > total and (not named or 2 * inside > within)}

    elements, words = defaultdict(lambda: [0, 0]), defaultdict(lambda: [0, 0])
    for b in found:
        for number, labels in b.labelled:
            if not labels & READERS:
                elements[number][0] += b.plain
                elements[number][1] += b.plain * b.article
    wrappers = most(elements)
    for b in found:
        for word in {w for number, labels in b.labelled if number not in wrappers for w in labels - READERS}:
            words[word][0] += b.plain
            words[word][1] += b.plain * b.article
    common = most(words)
    return [any(number not in wrappers and labels - common for number, labels in b.labelled) for b in found]


def _around(root: tuple[str, ...], found: list[Block]) -> list[Block]:
    """The blocks below ``root`` and those that belong to them.

    A title or a short section often lies in a container beside the one with most
    of the text. So the closest element that holds all headings and sentences gives
    the blocks, without containers beside ``root`` whose text is mostly links.
    """
    beside = []  # number of elements shared with root, container; None below root
    sizes = defaultdict(lambda: [0, 0])
    for b in found:
        shared = next((i for i, (a, r) in enumerate(zip(b.path, root, strict=False)) if a != r), min(len(b.path), len(root)))
        beside.append(None if shared == len(root) else (shared, b.path[:shared + 1]))
        if beside[-1]:
            sizes[beside[-1]][0] += len(b.text)
            sizes[beside[-1]][1] += b.plain
    prose = {key for key, (size, plain) in sizes.items() if 2 * plain >= size}
    depth = min((key[0] for b, key in zip(found, beside, strict=True) if key in prose and (
        _SENTENCE.search(b.text) or any(tag.split(".")[0] in HEADINGS for tag in b.path))), default=len(root))
    return [b for b, key in zip(found, beside, strict=True) if key is None or key in prose and key[0] >= depth]


def main_text(page: str | None) -> str:
    """The article of a page, a line for each block.

    Length and punctuation of the text are summed for each path of tags. Both
    sums are smoothed over paths that lie next to each other, and fused. Paths that
    labels speak against are scored apart, without links, and lowered. Paths above a share of the best one mark
    the content. The closest element around them that is an article, or else
    their common parent with the headings and sentences beside it, gives the text;
    its short headings and paragraphs stay, labelled ones only if their path is
    content.
    """
    found = blocks(page or "")
    doubtful = _doubtful(found, page or "")
    if all(doubtful):
        return ""
    keys = [(b.path, doubt) for b, doubt in zip(found, doubtful, strict=True)]
    length, marks = defaultdict(float), defaultdict(float)
    order = list(dict.fromkeys(keys))
    for key, b in zip(keys, found, strict=True):
        length[key] += b.plain if key[1] else len(b.text)
        marks[key] += len(_PUNCTUATION.findall(b.text))

    order.sort(key=lambda key: key[1])
    clear = sum(not doubt for _, doubt in order)

    def smooth(values: dict) -> list[float]:
        row = [values[key] for key in order]
        return [0.8 * v + 0.1 * (row[max(0, i - 1)] + row[min(clear - 1, i + 1)]) if i < clear else v for i, v in enumerate(row)]

    fused = [(a * (1 + b)) ** 0.5 * (LABELLED if doubt else 1)
             for a, b, (_, doubt) in zip(smooth(length), smooth(marks), order, strict=True)]
    top = max(fused)
    content = {key for key, score in zip(order, fused, strict=True) if score >= 0.2 * top}
    best = order[fused.index(top)][0]
    kept = [b for key, b in zip(keys, found, strict=True) if not key[1] or key in content]
    named = [i for i, tag in enumerate(best) if tag.split(".")[0] in ("article", "main")]
    if named:
        root = best[:named[-1] + 1]
        return "\n".join(b.text for b in kept if b.path[:len(root)] == root)
    near = [path[:-1] for path, _ in content if path[:2] == best[:2]] or [best[:-1]]
    depth = 0
    while all(len(p) > depth and p[depth] == near[0][depth] for p in near):
        depth += 1
    return "\n".join(b.text for b in _around(near[0][:depth], kept))


def with_main_text(pages: DataFrame, html_col: str = "html", output_col: str = "text") -> DataFrame:
    """``pages`` with the main text of each page in place of its HTML.

    A null or empty page, and one without article text, gets an empty text. All
    rows and all other columns stay; a column named ``output_col`` is replaced.
    """
    rest = [c for c in pages.columns if c not in (html_col, output_col)]
    schema = pages.select(*(f"`{c}`" for c in rest), pages[html_col].cast("string").alias(output_col)).schema

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py()) for page in batch.column(len(rest))], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], batch.schema.names)

    return pages.select(*(f"`{c}`" for c in rest), pages[html_col].cast("string").alias(output_col)).mapInArrow(extract, schema)
