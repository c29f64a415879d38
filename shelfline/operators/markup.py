"""A lenient HTML parser and selector engine.

This is the only Python code that the extraction jobs run on executors, because Spark's XPath
functions require well-formed XML. It supports only the selector forms used by site rules: ``tag``,
``.class``, ``#id``, ``[attr*='text']``, descendant and ``>`` combinators, and
``//tag[contains(@attr, 'text')]``.
"""

import html
import re
from bisect import bisect_left
from collections import defaultdict
from itertools import accumulate

_MARKUP_TOKEN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style)(?=[\s/>]).*?(?:</\1[^>]*>|\Z)
           | (/?[a-z][^\s/>]*+)((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>
           | [!?/][^>]*>
           | [a-z!?/].*\Z )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_CLOSED_ENTITY = re.compile(r"&#?\w+;")
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_WHITESPACE = re.compile(r"[^\S\x1c-\x1f]+")

_XPATH = re.compile(
    r"""//([\w*-]+)\[\s*contains\(\s*@([\w-]+)\s*,\s*("[^"]*"|'[^']*')\s*\)\s*\]"""
)
_CSS_PREDICATE = re.compile(
    r"""([.#])([\w-]+)|\[\s*([\w-]+)\s*\*=\s*("[^"]*"|'[^']*'|[\w-]+)\s*\]"""
)
_CSS_STEP = re.compile(
    rf"(^|\s*>\s*|\s+)(?=[\w*.#\[])([\w-]+|\*)?((?:{_CSS_PREDICATE.pattern})*)"
)

_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = set(
    "article aside blockquote div dl footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre "
    "section table ul".split()
)

# Optional HTML end tags. Maps a start tag to the open tags that it implicitly closes and the
# boundary tags at which the search for them stops.
_IMPLIED_END_TAGS = {
    **dict.fromkeys(_BLOCK_TAGS, ({"p"}, _BLOCK_TAGS | {"li", "td", "th"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"tr", "table"})),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    "tr": ({"tr"}, {"table"}),
    "li": ({"li"}, {"ul", "ol"}),
}


class Element:
    """An HTML element, with its position in the page and the range of text nodes it contains."""

    __slots__ = ("tag", "source", "parent", "index", "first_text", "end_text")

    def __init__(self, tag, source, parent, index, first_text, end_text):
        self.tag = tag
        self.source = source
        self.parent = parent
        self.index = index
        self.first_text = first_text
        self.end_text = end_text

    def attribute(self, name):
        """Return an attribute's value with entities decoded, or an empty string if it is absent."""
        for key, *value in _ATTRIBUTE.findall(self.source):
            if key.lower() == name:
                return _CLOSED_ENTITY.sub(
                    lambda entity: _unescape(entity[0]), "".join(value)
                )
        return ""

    def passes(self, name, text, whole_word):
        """Return whether an attribute contains ``text`` as a substring or as a whole word."""
        if text not in self.source and "&" not in self.source:
            return False
        value = self.attribute(name)
        return text in (value.split() if whole_word else value)


class Page:
    """A parsed HTML page. Accepts any text, and parses truncated pages as far as they go."""

    def __init__(self, markup):
        parts = _MARKUP_TOKEN.split(markup)
        self.texts = parts[::4]
        self.line_starts = set()
        self.elements = []
        self._open = None
        self._open_by_tag = defaultdict(list)
        for text_index, (tag, source) in enumerate(
            zip(parts[2::4], parts[3::4]), start=1
        ):
            if tag is None:
                continue
            tag = tag.lower()
            if tag[0] == "/":
                self._end((tag[1:],), (), text_index)
                continue
            if tag in _IMPLIED_END_TAGS:
                self._end(*_IMPLIED_END_TAGS[tag], text_index)
            end_text = text_index if tag in _VOID_TAGS else len(self.texts)
            self.elements.append(
                Element(
                    tag, source, self._open, len(self.elements), text_index, end_text
                )
            )
            if tag == "br":
                self.line_starts.add(text_index)
            elif tag not in _VOID_TAGS:
                self._open = self.elements[-1]
                self._open_by_tag[tag].append(self._open.index)

    def _innermost(self, tags):
        innermost = -1
        for tag in tags:
            if indexes := self._open_by_tag.get(tag):
                innermost = max(innermost, indexes[-1])
        return innermost

    def _end(self, tags, boundary_tags, text_index):
        index = self._innermost(tags)
        if index < 0 or index < self._innermost(boundary_tags):
            return
        while self._open and self._open.index >= index:
            self._open_by_tag[self._open.tag].pop()
            self._open.end_text, self._open = text_index, self._open.parent

    def select(self, selectors):
        """Return the matches, in document order, of the first compiled selector that has any."""
        for steps in selectors:
            matches = None
            for is_child, tag, predicates in steps:
                scope, matches = matches, [
                    e for e in self.elements if not tag or e.tag == tag
                ]
                for predicate in predicates:
                    by_source = {e.source: e for e in matches}
                    matching_sources = {
                        source
                        for source, e in by_source.items()
                        if e.passes(*predicate)
                    }
                    matches = [e for e in matches if e.source in matching_sources]
                if scope is not None:
                    matches = _filter_in_scope(matches, scope, is_child)
            if matches:
                return matches
        return []

    def descendants(self, element, tag):
        """Yield the descendants of ``element`` with the given tag, in document order."""
        for index in range(element.index + 1, len(self.elements)):
            if self.elements[index].first_text >= element.end_text:
                return
            if self.elements[index].tag == tag:
                yield self.elements[index]

    def text(self, element):
        """Return the rendered text, with whitespace collapsed and a newline at each ``br``."""
        lines = [[]]
        for text_index in range(element.first_text, element.end_text):
            if text_index in self.line_starts:
                lines.append([])
            lines[-1].append(_unescape(self.texts[text_index]))
        return "\n".join(
            [_WHITESPACE.sub(" ", "".join(line)).strip(" ") for line in lines]
        ).strip("\n")


def _filter_in_scope(elements, scope, children_only):
    """Keep the children or descendants of ``scope``. Both inputs must be in document order."""
    if children_only:
        parents = set(scope)
        return [e for e in elements if e.parent in parents]
    starts = [ancestor.index for ancestor in scope]
    running_max_end = list(
        accumulate((ancestor.end_text for ancestor in scope), max, initial=0)
    )
    return [
        e
        for e in elements
        if e.first_text < running_max_end[bisect_left(starts, e.index)]
    ]


def _unescape(text):
    """Decode HTML entities.

    Python rejects very long integers, so numeric entities are truncated to eight digits, which is
    already an invalid code point.
    """
    return (
        html.unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text)) if "&" in text else text
    )


def compile_selector(selector):
    """Compile a selector into ``(is_child, tag, predicates)`` steps, or none if it is unparseable."""
    selector = selector.strip()
    if xpath := _XPATH.fullmatch(selector):
        selector = "{}[{}*={}]".format(*xpath.groups())
    matches = list(_CSS_STEP.finditer(selector))
    if "".join(match[0] for match in matches) != selector or selector.startswith(">"):
        return []
    steps = []
    for match in matches:
        predicates = [
            (
                ("class" if prefix == "." else "id", identifier, True)
                if prefix
                else (name.lower(), text.strip("'\""), False)
            )
            for prefix, identifier, name, text in _CSS_PREDICATE.findall(match[3])
        ]
        steps.append((">" in match[1], (match[2] or "").lower().strip("*"), predicates))
    return steps


def product_parts(page, name_selectors, price_selectors, row_selectors):
    """Extract the name, price and raw spec label/value pairs from a product page."""
    name, price = (
        page.text(matches[0]) if (matches := page.select(selectors)) else None
        for selectors in (name_selectors, price_selectors)
    )
    spec_pairs = []
    for row in page.select(row_selectors):
        if row.tag == "tr":
            labels = values = page.descendants(row, "td")
        else:
            labels = page.descendants(row, "p")
            values = page.descendants(row, "div")
        label = next(labels, None)
        value = next(values, None)
        if label and value:
            spec_pairs.append((page.text(label), page.text(value)))
    return name, price, spec_pairs


def link_parts(page, link_selectors):
    """Extract the non-empty ``href`` values matched by a list page's selectors."""
    hrefs = (
        element.attribute("href").strip() for element in page.select(link_selectors)
    )
    return ([href for href in hrefs if href],)
