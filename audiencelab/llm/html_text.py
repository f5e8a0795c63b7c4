"""The main text of web pages, by rules on blocks in two passes.

A page falls into blocks at its block-level tags. The first pass decides the
clear cases: the article is kept whole, and what stands in a menu, footer,
advert, form or comment section is left out. Where the markup does not tell,
blocks made of links are left out, and long blocks with the share of function
words that prose has are kept; if most of the long text has few of the known
function words, the page is in another language and all of it is kept. In the second pass the undecided ones,
such as headings and short paragraphs, take over the label of the nearest
decided neighbour in the same part of the page, or else that part's own.

Forms and class names mislead where they wrap the page: an article in such a
wrapper still counts, and a wrapper with most of the page's words is looked into.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = frozenset(
    "the of and to in a is that for it was on are as with be by at this from or an not but have "
    "der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als auch es an "
    "le la les de des et en un une du est que dans pour qui par sur au pas plus ne se ce il "
    "el los las y en del se por con para una su al lo como más o pero sus".split()
)
MIN_PROSE_WORDS, MIN_FUNCTION_SHARE, MAX_LINK_SHARE = 12, 0.12, 0.5

#: Elements whose text is not shown. The raw ones hold no tags but their own end.
RAW = frozenset("script style title textarea iframe".split())
UNSEEN = RAW | frozenset("noscript template svg annotation annotation-xml object select button".split())
SELF_CLOSING = frozenset("svg math".split())
LEFT_OUT = frozenset("nav footer aside menu dialog".split())
MAIN = frozenset("article main".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = (
    frozenset(
        "address blockquote body caption center dd details div dl dt fieldset figcaption figure header hr html legend li "
        "ol p pre section summary table tbody td tfoot th thead tr ul".split()
    )
    | {"form"}
    | LEFT_OUT
    | MAIN
    | HEADINGS
)
#: Words in a class, an id or a role that mark a part of the page as something else than the article.
OTHER_PARTS = re.compile(
    r"(?:^|[\s_-])(?<!has[_-])(?<!with[_-])(?<!no[_-])(ad|ads|advert|adverts|advertisement|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|"
    r"disclaimer|footer|form|header|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|popup|promo|"
    r"promotion|related|replies|reply|respond|search|share|sharing|sidebar|signup|social|sponsor|sponsored|sponsors|"
    r"subscribe|toolbar|widget)(?=$|[\s_-])",
    re.I,
)
#: Those of them that name the frame of a page, not a text of its own such as comments.
FRAMES = frozenset("banner form header masthead menu nav navbar navigation search sidebar toolbar widget".split())
#: Those that also tell what a single heading or paragraph of an article is.
INSERTED = frozenset(
    "ad ads advert adverts advertisement cookie cookies disclaimer newsletter notice notices promo promotion sponsor sponsored sponsors".split()
)
#: Elements within a line, whose class names speak of looks.
PHRASES = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var".split())
#: Letters of scripts without spaces between words; two of them count as a word.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]")
_TAG = re.compile(
    r"<!--.*?(?:-->|$)|<!\[CDATA\[.*?(?:\]\]>|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)(?:>|$)",
    re.S,
)
_NAMED = re.compile(r"(?:^|\s)(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.I)


@dataclass
class Part:
    """An element whose markup tells what it holds: ``main``, ``article``, ``frame``, ``other`` or ``never``.

    ``words`` outside links and headings, ``headlines`` and ``articles`` include those of inner parts.
    """

    outer: int
    kind: str
    in_main: bool
    words: int = 0
    headlines: int = 0
    articles: int = 0


@dataclass
class Block:
    """``in_article`` is None where the markup does not tell, and ``kept`` where the first pass does not."""

    text: str
    linked: int
    part: int
    heading: str
    in_article: bool | None = None
    kept: bool | None = None


def _kind(tag: str, attributes: str, in_main: bool) -> str:
    """The kind of part that the element starts, or nothing."""
    kind = "never" if tag in LEFT_OUT else tag if tag in MAIN else "frame" if tag == "form" or (tag == "header" and not in_main) else ""
    for name, *values in _NAMED.findall(attributes) if attributes else ():
        name, value = name.lower(), "".join(values)
        if name == "hidden" or (name == "aria-hidden" and value == "true") or (name == "style" and re.search(r"display\s*:\s*none", value)):
            return "never"
        if name in ("class", "id", "role") and kind in ("", "frame") and tag not in ("html", "body") and tag not in PHRASES:
            # Within an article, a header holds the headline.
            words = {w.lower() for w in OTHER_PARTS.findall(value)} - ({"header"} if in_main else set())
            if in_main and (tag == "p" or tag in HEADINGS):
                words &= INSERTED
            kind = "other" if words - FRAMES else "frame" if words else kind
    return kind


def _enter(parts: list[Part], outer: int, tag: str, attributes: str) -> int:
    """The part that the element belongs to, which may be a new one."""
    around = parts[outer]
    if around.kind == "never":
        return outer
    in_main = around.in_main or around.kind in MAIN
    if kind := _kind(tag, attributes, in_main):
        parts.append(Part(outer, kind, in_main))
        return len(parts) - 1
    return outer


def _label(parts: list[Part], found: list[Block]) -> None:
    """Set ``in_article``: True within the article, False within other parts, None where only the text can tell."""
    for block in found:
        part = parts[block.part]
        if block.heading:
            part.headlines += block.heading == "h1"
        elif block.linked <= MAX_LINK_SHARE * len(block.text):
            part.words += len(block.text.split())
    for part in reversed(parts[1:]):
        if part.kind != "never":
            around = parts[part.outer]
            around.words += part.words
            around.headlines += part.headlines
            around.articles += part.articles + (part.kind in MAIN and part.words > 0)
    page, labels = parts[0], [None]
    for part in parts[1:]:
        label = labels[part.outer]
        if part.kind in MAIN:
            out = label is False and (part.in_main or (part.kind == "article" and parts[part.outer].kind == "other"))
            labels.append(not out)
        else:
            labels.append(label if _is_wrapper(part, page) else False)
    for block in found:
        block.in_article = labels[block.part]


def _is_wrapper(part: Part, page: Part) -> bool:
    """Whether the part holds what the page is about, whatever its name says."""
    if part.kind == "never" or 2 * part.words <= page.words:
        return False
    if part.kind == "other":
        return part.words == page.words or part.headlines == page.headlines > 0
    return part.in_main or part.articles > 0 or not page.articles


def blocks(page: str) -> list[Block]:
    """All blocks with text, after the first pass."""
    found: list[Block] = []
    parts = [Part(0, "", False)]
    stack: list[tuple[str, int]] = [("", 0)]
    texts: list[str] = []
    linked, in_link, heading, at = 0, False, "", 0

    def close() -> None:
        nonlocal linked
        if text := " ".join("".join(texts).split()):
            found.append(Block(text, linked, stack[-1][1], heading))
        texts.clear()
        linked = 0

    while at < len(page):
        tag = _TAG.search(page, at)
        piece = html.unescape(page[at : tag.start() if tag else len(page)])
        texts.append(piece)
        linked += len(piece) if in_link else 0
        if not tag:
            break
        at, ends, name = tag.end(), bool(tag[1]), (tag[2] or "").lower()
        if name in SELF_CLOSING and not ends and tag[3].endswith("/"):
            continue
        if name in UNSEEN and not ends:
            at = _end_of_unseen(page, at, name, next((tag for tag, _ in reversed(stack) if tag in BLOCKS), ""))
        elif name == "a":
            in_link = not ends
        elif name == "br":
            texts.append(" ")
        elif ends:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == name), 0)
            if depth or name in BLOCKS:
                close()
                heading = "" if name in HEADINGS else heading
            if depth:
                del stack[depth:]
        elif name and name not in VOID or name == "hr":
            if name in BLOCKS:
                close()
                if stack[-1][0] == "p" or name == stack[-1][0] == "li":
                    stack.pop()
                heading = name if name in HEADINGS else ""
            part = _enter(parts, stack[-1][1], name, tag[3])
            if name not in BLOCKS:
                if part == stack[-1][1]:
                    continue
                close()
            if name not in VOID:
                stack.append((name, part))
    close()
    _label(parts, found)
    _first_pass(found)
    return found


def _end_of_unseen(page: str, start: int, name: str, around: str) -> int:
    """Where the element's text ends: at its end tag, or without one where the block ``around`` it does."""
    if name in RAW:
        end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, start)
        return end.end() if end else len(page)
    depth = {name: 1, around: 1}
    for tag in _TAG.finditer(page, start):
        inner = (tag[2] or "").lower()
        if inner in depth and not (tag[3] or "").endswith("/"):
            depth[inner] += -1 if tag[1] else 1
            if not depth[inner]:
                return tag.end() if inner == name else tag.start()
    return start


def _first_pass(found: list[Block]) -> None:
    """Set ``kept`` where the markup, the links or the words decide."""
    known, unknown, open_blocks = 0, 0, []
    for block in found:
        block.kept = block.in_article
        if block.kept is not None:
            continue
        if block.linked > MAX_LINK_SHARE * len(block.text) and not block.heading:
            block.kept = False
            continue
        words = block.text.lower().split()
        count = len(words) if block.text.isascii() else max(len(words), len(_UNSPACED.findall(block.text)) // 2)
        if count < MIN_PROSE_WORDS:
            continue
        if sum(w.strip(".,;:!?\"'()") in FUNCTION_WORDS for w in words) >= MIN_FUNCTION_SHARE * len(words):
            block.kept = True
            known += count
        else:
            open_blocks.append(block)
            unknown += count
    if unknown > known:
        for block in open_blocks:
            block.kept = True


def main_text(page: str | None) -> str:
    """The kept blocks in page order, one on a line; white space within a block is one space."""
    found = blocks(page or "")
    before, after = _decided(found), _decided(found[::-1])[::-1]
    return "\n".join(b.text for b, left, right in zip(found, before, after) if _second_pass(b, left, right))


def _second_pass(block: Block, left: tuple[bool, int] | None, right: tuple[bool, int] | None) -> bool:
    if block.kept is not None:
        return block.kept
    near = [side for side in ((right,) if block.heading else (left, right)) if side]
    least = min((distance for _, distance in near), default=0)
    return any(kept for kept, distance in near if distance == least)


def _decided(found: list[Block]) -> list[tuple[bool, int] | None]:
    """For each block, the last one before it in the same part that the first pass decided: its label and distance."""
    nearest, last, part = [], None, None
    for at, block in enumerate(found):
        if block.in_article is not part:
            last, part = None, block.in_article
        nearest.append((last[0], at - last[1]) if last else None)
        if block.kept is not None:
            last = block.kept, at
    return nearest


def extract_main_text(pages: DataFrame, html_col: str = "html", out: str = "text") -> DataFrame:
    """``pages`` with the string column ``out``, which is empty where a page has no main text or is NULL.

    A column of that name is replaced. Broken and cut-off markup is read as far as it goes.
    """

    @F.arrow_udf(T.StringType())
    def run(column: pa.Array) -> pa.Array:
        return pa.array([main_text(p) for p in column.to_pylist()], pa.string())

    return pages.withColumn(out, run.asNondeterministic()(html_col))
