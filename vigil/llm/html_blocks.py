"""Cut an HTML page into its blocks of text, each with the marks of the elements around it.

The reader follows what browsers do with careless markup: ``p``, ``li``, table cells
and the like end where the next one begins, an end tag without a start is ignored, and
a tag that the end of the page cuts off is dropped.  It goes over a page once, whatever
the nesting.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from dataclasses import dataclass

TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^"'>]++|"[^"]*+"|'[^']*+')*+)>""")
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not text of the page.
UNSEEN = frozenset("script style noscript template title svg math iframe object".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label map mark "
                   "meter output picture progress q ruby rp rt s samp small span strike strong sub sup time tt u var "
                   "wbr".split())
# What an element's start tag ends, if it is open within the given borders.
ENDS = {name: frozenset(ends.split()) for name, ends in {
    "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option",
    "tbody": "tr td th thead tbody", "tfoot": "tr td th tbody"}.items()}
BORDERS = frozenset("ul ol dl table select body".split())
MARKS = 256


@dataclass(slots=True)
class Block:
    text: str
    start: int  # where the text begins in the page
    marks: int  # a bit for each hashed name, class or id word of the elements around it
    own: int  # the same for the innermost element alone
    linked: int  # letters of links


def _marks(name: str, attributes: str) -> int:
    words = {name}
    for found in NAMES.findall(attributes):
        words.update(w.lower() for w in WORD.findall("".join(found)))
    bits = 0
    for word in words:
        bits |= 1 << zlib.crc32(word.encode()) % MARKS
    return bits


def text_blocks(page: str) -> list[Block]:
    """All blocks of text of a page in their order; white space in a block is one space, and its ends are trimmed."""
    blocks: list[Block] = []
    stack = [("", 0, 0)]
    pieces: list[str] = []
    start = links = linked = 0
    known: dict[tuple[str, str], int] = {}
    opened: Counter[str] = Counter()

    def end_block() -> None:
        nonlocal pieces, linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            blocks.append(Block(text, start, stack[-1][1], stack[-1][2], linked))
        pieces, linked = [], 0

    def add(text: str, at: int) -> None:
        nonlocal start, linked
        if not pieces and text and not text.isspace():
            start = at
        if pieces or not text.isspace():
            pieces.append(text)
            linked += len(text) if links else 0

    def close(depth: int) -> None:
        opened.subtract(element[0] for element in stack[depth:])
        del stack[depth:]

    at = 0
    while (tag := page.find("<", at)) >= 0:
        if tag > at:
            add(page[at:tag], at)
        if page.startswith("<!--", tag):
            end = page.find("-->", tag + 4)
            at = end + 3 if end >= 0 else len(page)
            continue
        if page[tag + 1:tag + 2] in ("!", "?"):
            end = page.find(">", tag)
            at = end + 1 if end >= 0 else len(page)
            continue
        found = TAG.match(page, tag)
        if not found:
            if re.match(r"</?[a-zA-Z]", page[tag:tag + 3]) or tag == len(page) - 1:
                at = len(page)
                break
            add("<", tag)
            at = tag + 1
            continue
        at, closing, name, attributes = found.end(), found[1], found[2].lower(), found[3]
        if name in UNSEEN:
            if not closing and not attributes.endswith("/"):
                end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            continue
        if name in INLINE:
            if name == "br":
                add(" ", tag)
            elif name == "a":
                links = 0 if closing else 1
            continue
        end_block()
        links = 0
        if closing:
            if opened[name] > 0:
                depth = len(stack) - 1
                while stack[depth][0] != name:
                    depth -= 1
                close(depth)
            continue
        if stack[-1][0] == "p":
            close(len(stack) - 1)
        if name in ENDS:
            i = len(stack) - 1
            while i > 0 and len(stack) - i < 16 and stack[i][0] not in BORDERS:
                if stack[i][0] in ENDS[name]:
                    close(i)
                i -= 1
        if name not in VOID:
            key = (name, attributes)
            own = known.get(key)
            if own is None:
                own = known[key] = _marks(name, attributes)
            opened[name] += 1
            stack.append((name, stack[-1][1] | own, own))
    if at < len(page):
        add(page[at:], at)
    end_block()
    return blocks
