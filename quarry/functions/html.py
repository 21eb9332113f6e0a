"""Element extraction from stored HTML, as vectorised (Arrow) UDFs.

Spark has no HTML parser, and regular expressions cannot tell markup inside
``<script>`` from real markup or cope with unclosed tags. This module is the one place
where Python runs inside tasks: a small, tolerant, standard-library parse that turns a
page into ``(rule, position, row, text, attr)`` records for a fixed list of selectors.
The records are exploded and processed further with native Spark expressions.

Selectors are deliberately simple: a tag name (or several), optionally a class token,
required attribute values, an enclosing element, and the name of an attribute whose
value is returned. Only the HTML column is shipped to Python; keys stay in the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from html.parser import HTMLParser
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ELEMENT_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("rule", T.IntegerType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("row", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("attr", T.StringType()),
]))

# Elements that never have content or an end tag.
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is raw text, not part of the document's text.
RAW_TEXT_TAGS = frozenset({"script", "style", "template"})
# A start tag of the key closes the open elements listed, while they are on top.
IMPLIED_END = {
    "tr": ("td", "th", "tr"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "li": ("li",),
    "option": ("option",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
}
HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
# Block-level start tags that close an open paragraph.
CLOSES_PARAGRAPH = frozenset(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header "
    "hr menu nav ol p pre section table ul".split())
PARAGRAPH_SCOPE = frozenset({"html", "table", "td", "th", "button", "caption", "template"})


@dataclass(frozen=True)
class Select:
    """Match elements by tag(s), an optional class token, attribute values and an ancestor.

    ``attr`` names an attribute whose value is returned; elements without it are skipped.
    ``inside`` requires an enclosing element matching another selector.
    """

    tag: str | tuple[str, ...]
    cls: str | None = None
    attr: str | None = None
    attrs: tuple[tuple[str, str], ...] = field(default_factory=tuple)
    inside: "Select | None" = None

    def matches_self(self, tag: str, attrs: dict[str, str | None]) -> bool:
        tags = (self.tag,) if isinstance(self.tag, str) else self.tag
        if tag not in tags:
            return False
        if self.cls is not None and self.cls not in (attrs.get("class") or "").split():
            return False
        if self.attr is not None and self.attr not in attrs:
            return False
        return all(attrs.get(k) == v for k, v in self.attrs)


class _Collector(HTMLParser):
    def __init__(self, rules: tuple[Select, ...]):
        super().__init__(convert_charrefs=True)
        self.rules = rules
        self.counts = [0] * len(rules)
        self.found: list[list] = []  # [rule, position, row, text parts, attr]
        # open elements: (tag, attrs, ids of found records, row index of the element if a tr)
        self.stack: list[tuple[str, dict, list[int], int]] = []
        self.rows = 0

    def _close_implied(self, tag: str) -> None:
        closes = IMPLIED_END.get(tag)
        if closes:
            while self.stack and self.stack[-1][0] in closes:
                self.stack.pop()
        if tag in HEADINGS and self.stack and self.stack[-1][0] in HEADINGS:
            self.stack.pop()
        if tag in CLOSES_PARAGRAPH:
            for i in range(len(self.stack) - 1, -1, -1):
                name = self.stack[i][0]
                if name == "p":
                    del self.stack[i:]
                    break
                if name in PARAGRAPH_SCOPE:
                    break

    def _inside(self, rule: Select) -> bool:
        return any(rule.matches_self(t, a) and (rule.inside is None or self._inside(rule.inside))
                   for t, a, _, _ in self.stack)

    def _current_row(self) -> int:
        for t, _, _, row in reversed(self.stack):
            if t == "tr":
                return row
        return -1

    def handle_starttag(self, tag, attrs):
        amap = dict(attrs)
        self._close_implied(tag)
        row = -1
        if tag == "tr":
            row = self.rows
            self.rows += 1
        ids = []
        for r, rule in enumerate(self.rules):
            if rule.matches_self(tag, amap) and (rule.inside is None or self._inside(rule.inside)):
                value = amap.get(rule.attr) if rule.attr else None
                self.found.append([r, self.counts[r], row if tag == "tr" else self._current_row(), [], value])
                self.counts[r] += 1
                ids.append(len(self.found) - 1)
        if tag not in VOID_TAGS:
            self.stack.append((tag, amap, ids, row))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS and self.stack and self.stack[-1][0] == tag:
            self.stack.pop()

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        if self.stack and self.stack[-1][0] in RAW_TEXT_TAGS:
            return
        for _, _, ids, _ in self.stack:
            for i in ids:
                self.found[i][3].append(data)


def parse_elements(html: str | None, rules: tuple[Select, ...]) -> list[dict]:
    """Every element matching one of ``rules`` in document order.

    Each record has the rule index, the element's position among that rule's matches,
    the index of the enclosing table row (``-1`` outside rows), the descendant text and
    the requested attribute. A page that cannot be parsed to the end keeps what was read
    before the failure, so one damaged page never fails a task.
    """
    if html is None:
        return []
    parser = _Collector(rules)
    try:
        parser.feed(html)
        parser.close()
    except Exception:  # a damaged page yields its readable part
        pass
    return [{"rule": r, "position": p, "row": row, "text": "".join(parts), "attr": value}
            for r, p, row, parts, value in parser.found]


def extract_elements(html: str | Column, rules: list[Select] | tuple[Select, ...]) -> Column:
    """Column of ``array<struct<rule, position, row, text, attr>>`` for the given selectors."""
    frozen = tuple(rules)

    @F.pandas_udf(ELEMENT_SCHEMA)
    def _extract(pages: pd.Series) -> pd.Series:
        return pages.map(lambda page: parse_elements(page, frozen))

    # Not deterministic to Spark, which then never copies the parser into a filter.
    return _extract.asNondeterministic()(F.col(html) if isinstance(html, str) else html)


def _joined(base: str | None, ref: str | None) -> str | None:
    try:
        return None if base is None or ref is None else urljoin(base, ref)
    except ValueError:  # such as "http://[bad"
        return None


@F.pandas_udf(T.StringType())
def _resolve(base: pd.Series, ref: pd.Series) -> pd.Series:
    return pd.Series([_joined(b, r) for b, r in zip(base, ref)], dtype=object)


def resolve_url(base: str | Column, ref: str | Column) -> Column:
    """Resolve a (possibly relative) reference against a base URL by RFC 3986 rules; NULL if malformed."""
    return _resolve(F.col(base) if isinstance(base, str) else base,
                    F.col(ref) if isinstance(ref, str) else ref)
