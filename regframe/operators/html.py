"""Executor-side page reading: one tokenizer pass per page.

This is the only Python that touches each page. It builds a light element tree and answers
the layout's questions (first span by id fragment, grid rows, cell texts). It returns raw
text; cleaning and row rules are applied afterwards as Spark expressions.

Tree rules follow what a browser-independent HTML tree builder does with the same tokens:
void elements close at once, an end tag closes up to the most recent open element of that
name and is ignored when none is open, entities are decoded, and the text of comments,
scripts, styles and templates is not part of any element's text.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from functools import cached_property
from html import unescape
from html.parser import HTMLParser
from itertools import accumulate

VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link menuitem meta param source track wbr "
    "basefont bgsound command frame image isindex nextid spacer".split()
)
# Elements whose strings are not ordinary text.
HIDDEN_TEXT_TAGS = frozenset(("script", "style", "template", "rt", "rp"))


class Element:
    __slots__ = ("tag", "_attrs", "children")

    def __init__(self, tag: str, attrs: dict | str):
        self.tag = tag
        self._attrs = attrs
        self.children: list = []

    @property
    def attrs(self) -> dict:
        """The attributes; those given as markup are read when first asked for."""
        if self._attrs.__class__ is str:
            self._attrs = _attr_dict(self._attrs)
        return self._attrs

    def text(self) -> str:
        """All descendant text, concatenated in document order."""
        if not self.children:
            return ""
        out: list[str] = []
        _strings(self, out)
        return "".join(out)

    def strings(self) -> list[str]:
        out: list[str] = []
        _strings(self, out)
        return out

    def classes(self) -> list[str]:
        return self.attrs.get("class", "").split()

    def descendants(self, tag: str) -> list["Element"]:
        """Descendant elements named ``tag``, in document order."""
        out: list[Element] = []
        _find_all(self, tag, out)
        return out

    def first_child(self, tag: str) -> "Element | None":
        for c in self.children:
            if c.__class__ is Element and c.tag == tag:
                return c
        return None


# Both walks keep their own stack of child iterators instead of recursing, so a page with
# thousands of unclosed, nested tags is still read rather than hitting the recursion limit.
def _strings(el: Element, out: list) -> None:
    stack = [iter(el.children)]
    while stack:
        for c in stack[-1]:
            if c.__class__ is str:
                out.append(c)
            else:
                stack.append(iter(c.children))
                break
        else:
            stack.pop()


def _find_all(el: Element, tag: str, out: list) -> None:
    stack = [iter(el.children)]
    while stack:
        for c in stack[-1]:
            if c.__class__ is Element:
                if c.tag == tag:
                    out.append(c)
                stack.append(iter(c.children))
                break
        else:
            stack.pop()


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("[document]", {})
        self.stack: list[Element] = [self.root]
        self.open_count: dict[str, int] = {}
        self.hidden = 0
        self.spans: list[Element] = []
        self.tables: list[Element] = []
        self.inputs: list[Element] = []
        self.by_tag: dict[str, list[Element]] = {}
        self.all: list[Element] = []

    def _open(self, tag: str, attrs: list) -> Element:
        d = {}
        for k, v in attrs:
            d[k] = "" if v is None else v
        el = Element(tag, d)
        self.stack[-1].children.append(el)
        self.all.append(el)
        if tag == "span":
            self.spans.append(el)
        elif tag == "table":
            self.tables.append(el)
        elif tag == "input":
            self.inputs.append(el)
        else:
            self.by_tag.setdefault(tag, []).append(el)
        return el

    def handle_starttag(self, tag, attrs):
        el = self._open(tag, attrs)
        if tag in VOID_TAGS:
            return
        self.stack.append(el)
        self.open_count[tag] = self.open_count.get(tag, 0) + 1
        if tag in HIDDEN_TEXT_TAGS:
            self.hidden += 1

    def handle_startendtag(self, tag, attrs):
        self._open(tag, attrs)

    def handle_endtag(self, tag):
        if not self.open_count.get(tag):
            return
        while len(self.stack) > 1:
            el = self.stack.pop()
            self.open_count[el.tag] -= 1
            if el.tag in HIDDEN_TEXT_TAGS:
                self.hidden -= 1
            if el.tag == tag:
                break

    def handle_data(self, data):
        if not self.hidden:
            self.stack[-1].children.append(data)

    def unknown_decl(self, data):
        if data.startswith("CDATA[") and not self.hidden:
            self.stack[-1].children.append(data[6:])


# A narrow grammar of well-formed markup: text, start tags whose attributes are all quoted or
# bare names, end tags, comments and a doctype. On text it accepts, it yields the same events
# as the standard tokenizer (same tag and attribute names, same unescaping, same comment and
# script boundaries) in a single regular-expression pass; a page with anything else (unquoted
# values, stray '<', a tag cut off by truncation, CDATA) is read by the standard tokenizer.
# One match takes the text before a tag with the tag, and an element that holds only text whole.
_WS = "[ \t\n\r\f]"
_TOKEN = re.compile(
    r"(?P<text>[^<]*)(?:"
    rf"<(?P<start>[a-zA-Z][a-zA-Z0-9]*)(?P<attrs>(?:{_WS}+[a-zA-Z_:][-a-zA-Z0-9_:.]*"
    rf"(?:{_WS}*={_WS}*(?:\"[^\"]*\"|'[^']*'))?)*){_WS}*(?:(?P<closed>/)>|>(?:(?P<only>[^<]*)</(?P=start)>)?)"
    rf"|</(?P<end>[a-zA-Z][a-zA-Z0-9]*){_WS}*>"
    r"|(?P<comment><!--)"
    r"|<![dD][oO][cC][tT][yY][pP][eE][^>]*>"
    r"|\Z)"
)
_ATTR = re.compile(rf"([a-zA-Z_:][-a-zA-Z0-9_:.]*)(?:{_WS}*={_WS}*(?:\"([^\"]*)\"|'([^']*)'))?")
# Where a comment ends, and where script or style content ends: the standard tokenizer's rules.
_COMMENT_END = re.compile(r"--\s*>")
_RAW_END = {tag: re.compile(r"</\s*%s\s*>" % tag, re.I) for tag in ("script", "style")}


class _Tree:
    """The element tree of one page, and all its elements in document order."""

    __slots__ = ("root", "all")


def _fast_tree(html: str) -> "_Tree | None":
    """Build the tree with the narrow grammar in one loop; None when the page falls outside it.

    Tree rules are those of ``_TreeBuilder``, inlined: void elements and self-closed tags are
    not pushed, an end tag pops to the most recent open element of its name (ignored when none
    is open), and text inside script, style, template, rt and rp is dropped.
    """
    root = Element("[document]", {})
    stack = [root]
    children = root.children
    open_count: dict = {}
    hidden = 0
    every: list = []
    pos, n = 0, len(html)
    match = _TOKEN.match
    while pos < n:
        m = match(html, pos)
        if m is None:
            return None
        pos = m.end()
        text, start, attrs, closed, only, end, comment = m.groups()
        if text and not hidden:
            children.append(unescape(text) if "&" in text else text)
        if start:
            tag = start.lower()
            el = Element(tag, attrs)
            children.append(el)
            every.append(el)
            if closed:
                continue
            if tag in VOID_TAGS:
                if only is not None:
                    # The text after a void element belongs to its parent.
                    pos = m.start("only")
                continue
            if only is not None:
                if only and not hidden and tag not in HIDDEN_TEXT_TAGS:
                    el.children.append(unescape(only) if "&" in only else only)
                continue
            raw_end = _RAW_END.get(tag)
            if raw_end is not None:
                close = raw_end.search(html, pos)
                if close is None:
                    return None
                # Script and style text is hidden; only the closing tag matters.
                pos = close.end()
                continue
            stack.append(el)
            children = el.children
            open_count[tag] = open_count.get(tag, 0) + 1
            if tag in HIDDEN_TEXT_TAGS:
                hidden += 1
        elif end:
            tag = end.lower()
            if not open_count.get(tag):
                continue
            while len(stack) > 1:
                el = stack.pop()
                open_count[el.tag] -= 1
                if el.tag in HIDDEN_TEXT_TAGS:
                    hidden -= 1
                if el.tag == tag:
                    break
            children = stack[-1].children
        elif comment:
            close = _COMMENT_END.search(html, pos)
            if close is None:
                return None
            pos = close.end()
    tree = _Tree()
    tree.root, tree.all = root, every
    return tree


def _attr_dict(attrs: str) -> dict:
    """Attributes as the tree keeps them: lower-case names, the last of a repeated name wins,
    a bare name holds "", a quoted value loses its quotes and is unescaped."""
    out = {}
    for name, dq, sq in _ATTR.findall(attrs):
        value = dq or sq
        out[name.lower()] = unescape(value) if "&" in value else value
    return out


class Page:
    """A parsed page and the lookups the layouts need."""

    def __init__(self, html: str):
        builder = _fast_tree(html)
        if builder is None:
            builder = _TreeBuilder()
            builder.feed(html)
            builder.close()
        self.root = builder.root
        self.all = builder.all
        self.spans = self.elements("span")
        self.tables = self.elements("table")

    @cached_property
    def span_ids(self) -> tuple[str, list[int]]:
        """All span ids, each followed by a separator that no field name holds, and where each
        starts, with the end of the text last. A search in the text tells the span by bisecting."""
        ids = [s.attrs.get("id") or "" for s in self.spans]
        return "".join([sid + "\0" for sid in ids]), [0, *accumulate(len(sid) + 1 for sid in ids)]

    def span_texts(self, fragments) -> list:
        """Per fragment, the text of the first span whose id contains it; None when none does."""
        out = []
        for frag in fragments:
            joined, starts = self.span_ids
            if not frag or "\0" in frag:
                # Outside the joined search: scan the ids one by one.
                hit = next((sp for sp in self.spans if sp.attrs.get("id") and frag in sp.attrs["id"]), None)
                out.append(hit.text() if hit is not None else None)
                continue
            pos = joined.find(frag)
            out.append(self.spans[bisect_right(starts, pos) - 1].text() if pos >= 0 else None)
        return out

    def named_texts(self, names) -> list:
        """Per name, the text of the first span whose id is that name or ends with it after an
        underscore or ``lbl``; None when none does."""
        hits = map(self._named_span, names)
        return [hit.text() if hit is not None else None for hit in hits]

    def _named_span(self, name: str) -> Element | None:
        joined, starts = self.span_ids
        pos = joined.find(name + "\0")
        while pos >= 0:
            at = bisect_right(starts, pos) - 1
            before = joined[starts[at] : pos]
            if pos + len(name) + 1 == starts[at + 1] and (not before or before.endswith(("_", "lbl"))):
                return self.spans[at]
            pos = joined.find(name + "\0", pos + 1)
        return None

    def keyed_grid(self, table_fragment: str, field_fragments) -> list:
        """Rows of the first table whose id contains the fragment: its first direct ``tbody``,
        every descendant ``tr`` with an id, and per field the first span whose id contains it."""
        table = None
        for t in self.tables:
            tid = t.attrs.get("id") or ""
            if tid and table_fragment in tid:
                table = t
                break
        if table is None:
            return []
        body = table.first_child("tbody")
        if body is None:
            return []
        rows = []
        for tr in body.descendants("tr"):
            if "id" not in tr.attrs:
                continue
            spans = [(s.attrs.get("id") or "", s) for s in tr.descendants("span")]
            values = []
            for frag in field_fragments:
                found = None
                for sid, span in spans:
                    if sid and frag in sid:
                        found = span.text()
                        break
                values.append(found)
            rows.append(values)
        return rows

    def positional_grid(self, table_index: int, table_class: str = "rgMasterTable") -> list:
        """Rows of the n-th table with the class: per descendant ``tr`` of its first direct
        ``tbody``, the texts of all descendant ``td`` and the row's stripped strings joined."""
        tables = [t for t in self.tables if table_class in t.classes()]
        if len(tables) <= table_index:
            return []
        body = tables[table_index].first_child("tbody")
        if body is None:
            return []
        rows = []
        for tr in body.descendants("tr"):
            cells = [td.text() for td in tr.descendants("td")]
            row_text = "".join(s.strip() for s in tr.strings())
            rows.append((cells, row_text))
        return rows

    def element_by_id(self, table_id: str) -> Element | None:
        for t in self.tables:
            if t.attrs.get("id") == table_id:
                return t
        return None

    def first_with_id_part(self, fragment: str) -> Element | None:
        """The first element of any kind whose id contains the fragment."""
        for el in self.all:
            eid = el.attrs.get("id") or ""
            if eid and fragment in eid:
                return el
        return None

    def first_with_classes(self, tag: str, classes: tuple[str, ...]) -> Element | None:
        """The first element named ``tag`` carrying all the classes."""
        for el in self.elements(tag):
            have = el.classes()
            if all(c in have for c in classes):
                return el
        return None

    def elements(self, tag: str) -> list[Element]:
        return [el for el in self.all if el.tag == tag]
