"""The main text of a web page, by how its text is distributed over lines.

Markup is stripped first: every block of the page becomes a line, and elements
that never hold the article (menus, forms, adverts, comments and so on) become a
gap of empty lines, as do the edges of an article element. Each line counts with
its characters outside links. Summed over a window that slides down the lines,
these lengths surge where running text begins and dive to nothing where it ends. The
longest stretch between a surge and a dive is the article, together with other
stretches of the same element, which adverts and the like have cut off, and with
stretches that rise nearly as high.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW = 3
HIGH = 0.5  # of the highest window sum, for a stretch outside the article's element

# A comment, a tag or a declaration. One that is never closed goes to the end of the page.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<name>[A-Za-z][^\s/>]*)(?P<rest>(?:[^>"']++|"[^"]*"|'[^']*'|["'])*+)>?|<[!?/][^>]*>?""", re.S)
ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role|style|hidden|aria-hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))|(?=[\s/]|$))""", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content isn't markup, up to their end tag.
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())
NOT_TEXT = frozenset("aside audio button canvas datalist dialog footer form map menu nav noscript object select svg template video".split())
ARTICLE = frozenset({"article", "main"})
CONTAINERS = ARTICLE | frozenset("blockquote body center details div dl fieldset figure header html ol section table ul".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCKS = CONTAINERS | HEADINGS | NOT_TEXT | frozenset(
    "address br caption dd dt figcaption hr legend li p pre summary tbody td tfoot th thead tr".split())
# What a start tag ends, besides a paragraph, which every block ends.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr"}}

# Names (class, id or role) of parts that don't belong to the article.
OTHER_PART = re.compile(
    r"(?:(?:site|page|global|main|top|bottom|left|right|post|article|entry|user|reader)[-_]?)?"
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|discussion|disqus|footer|gdpr"
    r"|login|menu|modal|nav|navbar|navigation|newsletter|notice|notification|pagination|pager|popup|promo\w*|recommend\w*"
    r"|related|replies|search|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)(?:[-_].*)?"
    r"|(?:(?:site|page|global|top)[-_]?)?(?:header|masthead)", re.I)


class Line(NamedTuple):
    text: str
    weight: int  # characters outside links
    home: int  # the article element around it, or the nearest container


class _Open(NamedTuple):
    """An element that isn't closed yet."""

    name: str
    left_out: bool  # its text doesn't count
    in_article: bool
    home: int


EMPTY = Line("", 0, -1)


def _is_other_part(name: str, rest: str) -> bool:
    if name in ("html", "body", "main"):
        return False
    for attribute, *values in ATTRIBUTE.findall(rest):
        attribute, value = attribute.lower(), "".join(values)
        if attribute == "style":
            if re.search(r"display\s*:\s*none", value, re.I):
                return True
        elif attribute == "hidden" or attribute == "aria-hidden" and value == "true":
            return True
        elif attribute in ("class", "id", "role") and any(map(OTHER_PART.fullmatch, value.split())):
            return True
    return False


def page_lines(html: str) -> list[Line]:
    """The blocks of a page in order, with gaps of ``WINDOW`` empty lines for what was left out."""
    lines: list[Line] = []
    open_ = [_Open("", False, False, 0)]
    names_open: Counter[str] = Counter()
    text, weight, at = [], 0, 0

    def end_line():
        nonlocal text, weight
        if whole := " ".join(unescape("".join(text)).split()):
            lines.append(Line(whole, weight, open_[-1].home))
        text, weight = [], 0

    def close(names: set[str], within: frozenset[str] = frozenset()):
        """Close the innermost open element with one of the names, and all inside it."""
        if not any(names_open[name] for name in names):
            return
        i = next(i for i in range(len(open_) - 1, 0, -1) if open_[i].name in names or open_[i].name in within)
        if open_[i].name in names:
            if any(element.left_out or element.name in ARTICLE for element in open_[i:]):
                end_line()
                lines.extend([EMPTY] * WINDOW)
            names_open.subtract(element.name for element in open_[i:])
            del open_[i:]

    while at < len(html):
        tag = MARKUP.search(html, at)
        if not open_[-1].left_out and (plain := html[at:tag.start() if tag else len(html)]):
            text.append(plain)
            # Linked headings are text as well.
            if not names_open["a"] or any(names_open[h] for h in HEADINGS):
                weight += len(plain.strip())
        if not tag:
            break
        at, name = tag.end(), (tag["name"] or "").lower()
        if name in BLOCKS:
            end_line()
        if not name or name in VOID:
            continue
        if tag["end"]:
            close({name})
        elif name in RAW:
            end = re.compile(f"</{name}", re.I).search(html, at)
            at = end.start() if end else len(html)
        else:
            if name in BLOCKS:
                close({"p"}, CONTAINERS)
            if name in ENDS:
                close(ENDS[name], CONTAINERS)
            _, left_out, in_article, home = open_[-1]
            left_out = (left_out and name != "main") or name in NOT_TEXT or (
                name == "header" and not in_article) or _is_other_part(name, tag["rest"])
            if left_out or name in ARTICLE:
                end_line()
                lines.extend([EMPTY] * WINDOW)
            if name in ARTICLE or name in CONTAINERS and not in_article:
                home = tag.start() + 1
            open_.append(_Open(name, left_out, in_article or name in ARTICLE, home))
            names_open[name] += 1
    end_line()
    return lines


def main_text(html: str | None) -> str:
    """The article of a page, its blocks joined by one blank; empty if there is none, and for NULL.

    Character references are decoded, and white space within a block becomes one
    blank. Markup that is cut off or never closed does no harm.
    """
    lines = page_lines(html or "")
    stretches, start = [], None
    for i in range(len(lines) + 1):
        block = sum(line.weight for line in lines[i:i + WINDOW])
        if block and start is None and lines[i].weight:  # surge
            start, highest = i, 0
        if start is not None:
            highest = max(highest, block)
            if not block:  # dive
                last = max(j for j in range(start, i) if lines[j].weight)
                stretches.append((highest, start, last + 1))
                start = None
    if not stretches:
        return ""
    size = lambda s: sum(line.weight for line in lines[s[1]:s[2]])
    longest = max(stretches, key=size)
    homes = {line.home for line in lines[longest[1]:longest[2]]}
    kept = [s for s in stretches if s[0] >= HIGH * longest[0] or any(line.home in homes for line in lines[s[1]:s[2]])]
    return " ".join(line.text for _, a, b in kept for line in lines[a:b] if line.text)


def extracted(html: Column) -> Column:
    """The main text of each page in a column of HTML."""
    return F.udf(main_text, "string", useArrow=True)(html)
