"""HTML pages as trees of blocks, without what never is main text."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

# Elements whose whole content is left out: markup for machines, and parts of a
# page that are not its article.
DROPPED = frozenset("head nav footer aside form button select dialog menu noscript svg math object audio video canvas map".split())
# Elements whose content is not markup; it runs to their own end tag.
RAW = "script style textarea template title iframe noembed noframes xmp"
# Elements inside a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark meter nobr output progress q ruby rb rt rp s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that an opening tag of one of these kinds closes, as far as the nearest container.
CLOSES = {
    "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"},
    "tr": {"tr", "td", "th", "p"}, "option": {"option"},
}
CONTAINERS = frozenset("ul ol dl table article section div main body blockquote".split())
# Words in a class, id or role that mark a part of the page as no part of the
# article; names such as "has-sidebar" only tell what stands next to it.
ASIDES = re.compile(
    r"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|menu|navbar|nav|navigation|breadcrumbs?|sidebar|footer|masthead|cookies?"
    r"|consent|notices?|alert|popup|modal|newsletter|subscribe|signup|comments?|replies|disqus|shar(?:e|ing)|social|related"
    r"|recommended|widget|complementary|contentinfo|search)(?![a-z])",
    re.IGNORECASE,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<(?P<raw>{RAW.replace(' ', '|')})\b[^>]*+(?:>.*?(?:</(?P=raw)\s*>|\Z)|\Z)|<[!?][^>]*+(?:>|\Z)"""
    r"""|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^>]*+(?:>|\Z))""",
    re.IGNORECASE | re.DOTALL,
)


@dataclass(slots=True)
class Block:
    """A stretch of text (``tag`` is empty) or an element with its blocks in page order."""

    tag: str
    name: str = ""
    text: str = ""
    inner: list[Block] = field(default_factory=list)


def parse_page(page: str) -> Block:
    """The body of a page as blocks; never fails, whatever tags are missing, crossed or cut off.

    Inline elements and line breaks do not end a block.  Texts have their
    character references decoded and white space reduced to single spaces.
    """
    root = Block("body")
    stack = [root]
    line: list[str] = []
    skipped: list[str] = []  # open elements inside a dropped one, outermost first

    def end_line() -> None:
        text = " ".join("".join(line).split())
        line.clear()
        if text:
            stack[-1].inner.append(Block("", text=text))

    def close(depth: int) -> None:
        end_line()
        del stack[depth:]

    place = 0
    for markup in MARKUP.finditer(page):
        if not skipped:
            line.append(html.unescape(page[place : markup.start()]))
        place = markup.end()
        if not markup["tag"]:
            continue
        tag, ends = markup["tag"].lower(), bool(markup["end"])
        if skipped:
            if ends and tag in skipped:
                del skipped[len(skipped) - 1 - skipped[::-1].index(tag) :]
            elif not ends and tag == skipped[0]:
                skipped.append(tag)
            continue
        if tag in VOID:
            line.append(" ")
            if tag == "hr":
                end_line()
            continue
        if ends:
            if tag not in INLINE and (depth := _depth(stack, tag)):
                close(depth)
            continue
        names = " ".join(a or b or c for a, b, c in NAMES.findall(markup["attributes"]))
        in_article = any(b.tag in ("article", "main") for b in stack)
        if tag not in ("html", "body", "article", "main") and (
            tag in DROPPED or (tag == "header" and not in_article) or ASIDES.search(names)
        ) or tag == "article" and ASIDES.search(names):
            if tag not in INLINE:
                end_line()
            skipped.append(tag)
        elif tag not in INLINE and tag not in ("html", "body"):
            closed = CLOSES.get(tag, {"p"})
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag in CONTAINERS:
                    break
                if stack[depth].tag in closed:
                    close(depth)
            end_line()
            # Long numbers in a name tell pages apart, not kinds of elements.
            block = Block(tag, re.sub(r"\d{3,}", "", names.lower()))
            stack[-1].inner.append(block)
            stack.append(block)
    if not skipped:
        line.append(html.unescape(page[place:]))
    end_line()
    return root


def _depth(stack: list[Block], tag: str) -> int:
    """Where the innermost open ``tag`` lies in the stack, or 0."""
    return next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
