"""Per-page HTML helper used inside the extraction tasks.

It builds an element tree from one page with the standard library tokenizer,
applying the tree-building rules of browsers that matter for ticket pages:
void elements, implied ``</p>``, ``</li>``, ``</dd>``, ``</dt>``, ``</option>``
and cell/row closing, end tags that close everything opened after them, and
stray end tags that are ignored. Comments, ``<script>`` and ``<style>`` bodies
are never markup or text.

Elements are stored in document (pre-order) order, so the subtree of element
``i`` is the index range ``[i, end[i]]`` and a scoped search is a range lookup.
Only tag selectors (``li``, case-insensitive) and class selectors (``.item``,
a whole class token) are supported.

This module has no Spark dependency; the Spark operators in
``pagemetrics.operators.extract`` call it once per page on executors.
"""

from __future__ import annotations

import bisect
import re
from html.parser import HTMLParser

# Elements that never have content or an end tag.
VOID = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)

# Elements whose body is raw data, never text or markup.
RAW = frozenset(["script", "style"])

# Start tags that close an open <p> (HTML tree construction, "in body" mode).
CLOSES_P = frozenset(
    (
        "address article aside blockquote center details dialog dir div dl fieldset "
        "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol "
        "p pre section summary table ul li dd dt listing plaintext xmp search"
    ).split()
)

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements of the "special" category: an end tag for another element stops here.
SPECIAL = frozenset(
    (
        "address applet area article aside base basefont bgsound blockquote body br button "
        "caption center col colgroup dd details dir div dl dt embed fieldset figcaption figure "
        "footer form frame frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html iframe img "
        "input keygen li link listing main marquee menu meta nav noembed noframes noscript "
        "object ol p param plaintext pre script search section select source style summary "
        "table tbody td template textarea tfoot th thead title tr track ul wbr xmp"
    ).split()
)

# Boundaries of the "has an element in scope" checks.
SCOPE = frozenset("applet caption html table td th marquee object template".split())
BUTTON_SCOPE = SCOPE | {"button"}
LIST_SCOPE = SCOPE | {"ol", "ul"}
TABLE_SCOPE = frozenset(["html", "table", "template"])

# End tags of the block group: ignored unless the element is in scope.
BLOCK_END = frozenset(
    (
        "address article aside blockquote button center details dialog dir div dl fieldset "
        "figcaption figure footer header hgroup listing main menu nav ol pre search section "
        "summary ul form"
    ).split()
)

# Elements that begin and end a text block: their edges separate words.
BLOCK = frozenset(
    (
        "address article aside blockquote body center dd details dialog dir div dl dt "
        "fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li "
        "main menu nav ol p pre section summary table tbody td tfoot th thead tr ul caption "
        "colgroup col legend listing option optgroup"
    ).split()
)

# Characters that collapse into one space in element text.
_WS = re.compile("[ \t\n\f\r ]+")
_TRIM = "".join(chr(c) for c in range(0x21))

DOCUMENT = 0


class Page(HTMLParser):
    """Element tree of one HTML page.

    Index 0 is the document node; elements follow in document order with
    ``tag``, ``classes``, ``parent``, ``children`` (element indices and text
    strings) and ``end`` (last index of the subtree).
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tag = ["#document"]
        self.classes = [frozenset()]
        self.parent = [-1]
        self.children: list[list] = [[]]
        self.end = [0]
        self.stack = [DOCUMENT]
        self._text_cache: dict[int, str] = {}
        self._match_cache: dict[str, list[int]] = {}
        self.feed(html)
        self.close()
        while len(self.stack) > 1:
            self._pop()
        self.end[DOCUMENT] = len(self.tag) - 1

    # ---- tree building -------------------------------------------------
    def _new(self, tag: str, attrs) -> int:
        idx = len(self.tag)
        cls = frozenset()
        for name, value in attrs:
            if name == "class" and value:
                cls = frozenset(value.split())
                break
        top = self.stack[-1]
        self.tag.append(tag)
        self.classes.append(cls)
        self.parent.append(top)
        self.children.append([])
        self.end.append(idx)
        self.children[top].append(idx)
        return idx

    def _pop(self) -> int:
        idx = self.stack.pop()
        self.end[idx] = len(self.tag) - 1
        return idx

    def _in_scope(self, tags, boundary) -> bool:
        for idx in reversed(self.stack[1:]):
            t = self.tag[idx]
            if t in tags:
                return True
            if t in boundary:
                return False
        return False

    def _pop_until(self, tags) -> None:
        while len(self.stack) > 1:
            if self.tag[self._pop()] in tags:
                return

    def _close_p(self) -> None:
        if self._in_scope(("p",), BUTTON_SCOPE):
            self._pop_until(("p",))

    def handle_starttag(self, tag, attrs):
        top = self.tag[self.stack[-1]]
        if tag in ("html", "body", "head") and tag in self.tag:
            return
        if tag in CLOSES_P:
            self._close_p()
            if tag in HEADINGS and self.tag[self.stack[-1]] in HEADINGS:
                self._pop()
            elif tag == "li":
                self._close_item(("li",))
            elif tag in ("dd", "dt"):
                self._close_item(("dd", "dt"))
        elif tag == "option" and top == "option":
            self._pop()
        elif tag in ("td", "th"):
            if self._in_scope(("td", "th"), TABLE_SCOPE):
                self._pop_until(("td", "th"))
        elif tag == "tr":
            if self._in_scope(("tr",), TABLE_SCOPE):
                self._pop_until(("tr",))
        elif tag == "a" and self._in_scope(("a",), SPECIAL):
            self._pop_until(("a",))
        idx = self._new(tag, attrs)
        if tag not in VOID:
            self.stack.append(idx)

    def _close_item(self, tags) -> None:
        for idx in reversed(self.stack[1:]):
            t = self.tag[idx]
            if t in tags:
                self._pop_until((t,))
                return
            if t in SPECIAL and t not in ("address", "div", "p"):
                return

    def handle_startendtag(self, tag, attrs):
        # A trailing slash on a non-void HTML element is ignored by browsers.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in ("html", "body", "head"):
            return
        if tag == "br":
            self.handle_starttag("br", [])
            return
        if tag in VOID:
            return
        if tag == "p":
            if not self._in_scope(("p",), BUTTON_SCOPE):
                self._new("p", [])
                return
            self._pop_until(("p",))
            return
        if tag == "li":
            if self._in_scope(("li",), LIST_SCOPE):
                self._pop_until(("li",))
            return
        if tag in ("dd", "dt"):
            if self._in_scope((tag,), SCOPE):
                self._pop_until((tag,))
            return
        if tag in HEADINGS:
            if self._in_scope(HEADINGS, SCOPE):
                self._pop_until(HEADINGS)
            return
        if tag in BLOCK_END:
            if self._in_scope((tag,), SCOPE):
                self._pop_until((tag,))
            return
        for idx in reversed(self.stack[1:]):
            t = self.tag[idx]
            if t == tag:
                self._pop_until((tag,))
                return
            if t in SPECIAL:
                return

    def handle_data(self, data):
        top = self.stack[-1]
        if self.tag[top] in RAW:
            return
        self.children[top].append(data)

    # Comments, declarations and processing instructions carry no content.
    def handle_comment(self, data):
        pass

    # ---- queries ---------------------------------------------------------
    def matches(self, selector: str) -> list[int]:
        """All element indices matching ``selector`` in document order."""
        found = self._match_cache.get(selector)
        if found is None:
            if selector.startswith("."):
                token = selector[1:]
                found = [i for i, c in enumerate(self.classes) if token in c]
            else:
                name = selector.lower()
                found = [i for i, t in enumerate(self.tag) if t == name and i > 0]
            self._match_cache[selector] = found
        return found

    def select(self, scope: int, selector: str) -> list[int]:
        """Matches within ``scope`` and its descendants, in document order."""
        found = self.matches(selector)
        lo = bisect.bisect_left(found, scope)
        hi = bisect.bisect_right(found, self.end[scope])
        return found[lo:hi]

    def text(self, idx: int) -> str:
        """Visible text of an element: whitespace runs collapse, block edges and
        ``<br>`` separate words, and the result is trimmed."""
        cached = self._text_cache.get(idx)
        if cached is not None:
            return cached
        pieces: list[str] = []
        todo = [idx]
        while todo:
            item = todo.pop()
            if isinstance(item, str):
                pieces.append(item)
                continue
            t = self.tag[item]
            if t in RAW:
                continue
            if t == "br":
                pieces.append(" ")
                continue
            block = t in BLOCK
            if block:
                pieces.append(" ")
                todo.append(" ")
            todo.extend(reversed(self.children[item]))
        out = _WS.sub(" ", "".join(pieces)).strip(_TRIM)
        self._text_cache[idx] = out
        return out

    def text_all(self, indices) -> str:
        """Texts of several matches joined by a space; '' when there are none."""
        return " ".join(self.text(i) for i in indices)


class MissingLabel(ValueError):
    """A ticket item has no label element, so the page cannot be read."""


# Selectors of the ticket layout: group, its label, date anchor, item, item
# label and item value.
DEFAULT_SPEC = {
    "group": ".ticketing-column",
    "group_label": "h2",
    "anchor": ".date",
    "item": ".item",
    "item_label": "div",
    "item_value": ".item-value",
}


def page_records(html: str, spec: dict | None = None):
    """Ticket records of one page as ``(type, day, duration, price_text)`` tuples.

    For each group, ``type`` is the text of all group labels. For each anchor in
    the group, its parent is the section and ``day`` the text of all anchors in
    that section; a section with k anchors yields its items k times. For each
    item in the section, ``duration`` is the text of its first label element
    (the item itself when it is one) and ``price_text`` the text of all values.
    Raises :class:`MissingLabel` when an item has no label element.
    """
    s = spec or DEFAULT_SPEC
    page = Page(html)
    out = []
    for group in page.matches(s["group"]):
        kind = page.text_all(page.select(group, s["group_label"]))
        for anchor in page.select(group, s["anchor"]):
            section = page.parent[anchor]
            day = page.text_all(page.select(section, s["anchor"]))
            for item in page.select(section, s["item"]):
                labels = page.select(item, s["item_label"])
                if not labels:
                    raise MissingLabel(
                        f"ticket item without a {s['item_label']} label element"
                    )
                out.append(
                    (
                        kind,
                        day,
                        page.text(labels[0]),
                        page.text_all(page.select(item, s["item_value"])),
                    )
                )
    return out


def page_matches(html: str, selector: str):
    """``(tag, text)`` of every element matching ``selector``, in document order."""
    page = Page(html)
    return [(page.tag[i], page.text(i)) for i in page.matches(selector)]
