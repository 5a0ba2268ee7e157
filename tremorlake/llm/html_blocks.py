"""Split an HTML page into blocks of visible text, annotated from the markup. Malformed HTML is tolerated."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from itertools import accumulate, count

# Block bit flags, in order: inside the page's main article, inside an element marked up as boilerplate,
# inside a top-level heading, mostly link text, and in a layout box rather than plain prose.
ARTICLE = 1
FURNITURE = 2
TITLE = 4
LINKS = 8
BOX = 16

# HTML tags grouped by their role in a page.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
CONTAINER_TAGS = frozenset("article body div main section td".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
CONTROL_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
# Open elements that each start tag implicitly closes. Any block tag also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?<!tag-)(?<!category-)(?:"
    r"ads?|advert\w*|sponsor\w*|promo\w*|banner|nav|navbar|navigation|menu|breadcrumbs?|pagination|masthead|"
    r"footer|contentinfo|copyright|sidebar|complementary|widget|related|share|sharing|social|cookies?|consent|"
    r"notice|popup|modal|newsletter|subscribe|signup|login|comments?|reply|replies|discussion"
    r")(?![a-z])"
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)"""
)
_HIDDEN_PATTERN = re.compile(
    r"""^(?:[^"']|"[^"]*"|'[^']*')*?\shidden(?![\w-])|display:\s*none|visibility:\s*hidden"""
)
# A numeric character reference that is too long for Python to parse and far outside the Unicode range.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")
# Matches a comment, a declaration, an element whose content is never rendered as text, or a tag.
_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    r"|(script|style|title|textarea|noscript|iframe)(?![\w-]).*?(?:</\1\s*>|\Z)"
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?)""",
    re.DOTALL | re.IGNORECASE,
)


@dataclass(slots=True)
class _Element:
    """An element spanning blocks `[start, end)`. `path` is the id of its tag and class path from the root."""

    tag: str
    number: int
    path: int
    start: int
    hidden: bool = False
    named: bool = False
    named_furniture: bool = False
    end: int = 0


@dataclass
class Blocks:
    """Parallel lists of each block's text, bit flags, element path id and enclosing container id."""

    texts: list[str] = field(default_factory=list)
    flags: list[int] = field(default_factory=list)
    paths: list[int] = field(default_factory=list)
    containers: list[int] = field(default_factory=list)


def split_blocks(html: str) -> Blocks:
    """Split `html` into text blocks, decoding character references and collapsing whitespace, including `<br>`."""
    parser = _BlockParser()
    parts = _MARKUP_PATTERN.split(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", html))
    parser.text(parts[0])
    for slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5], strict=True
    ):
        if slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes.lower())
        if text:
            parser.text(text)
    return parser.finish()


class _BlockParser:
    def __init__(self):
        self._blocks = Blocks()
        self._closed = []
        self._paths = {}
        self._open = [_Element("", 0, 0, 0)]
        self._open_tags = Counter()
        self._numbers = count(1)
        self._pieces = []
        self._link_length = 0
        self._in_link = False
        self._hidden_inline: list[str] = []

    def text(self, text: str) -> None:
        if not (self._hidden_inline or self._open[-1].hidden):
            self._pieces.append(unescape(text))
            self._link_length += len(self._pieces[-1]) if self._in_link else 0

    def open(self, tag: str, attributes: str) -> None:
        names = (
            " ".join(_NAME_ATTRIBUTE_PATTERN.findall(attributes)) if attributes else ""
        )
        is_boilerplate = bool(names and _BOILERPLATE_NAME_PATTERN.search(names))
        maybe_hidden = "hidden" in attributes or "none" in attributes
        hidden = tag in CONTROL_TAGS or bool(
            maybe_hidden and _HIDDEN_PATTERN.search(attributes)
        )
        if tag in BLOCK_TAGS:
            self._end_block()
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
            if tag not in VOID_TAGS:
                parent = self._open[-1]
                path_key = parent.path, tag, names and re.sub(r"\d", "", names)
                path = self._paths.setdefault(path_key, len(self._paths) + 1)
                hidden = hidden or parent.hidden or bool(self._hidden_inline)
                start = len(self._blocks.texts)
                self._open.append(
                    _Element(
                        tag,
                        next(self._numbers),
                        path,
                        start,
                        hidden,
                        bool(names),
                        is_boilerplate,
                    )
                )
                self._open_tags[tag] += 1
        elif tag == "br":
            self._pieces.append(" ")
        elif tag not in VOID_TAGS and (
            hidden or is_boilerplate or self._hidden_inline[:1] == [tag]
        ):
            if not attributes.endswith("/") and self._hidden_inline[:1] in ([], [tag]):
                self._hidden_inline.append(tag)
        elif tag == "a":
            self._in_link = "href" in attributes

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            while self._open_tags[tag] and self._pop() != tag:
                pass
        elif self._hidden_inline[:1] == [tag]:
            self._hidden_inline.pop()
        elif tag == "a":
            self._in_link = False

    def _pop(self) -> str:
        element = self._open.pop()
        element.end = len(self._blocks.texts)
        self._open_tags[element.tag] -= 1
        if not element.hidden:
            self._hidden_inline, self._in_link = [], False
        if element.end > element.start and (
            element.tag != "p" or element.named_furniture
        ):
            self._closed.append(element)
        return element.tag

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            tag = self._open[-1].tag
            open_tags = self._open_tags
            is_prose = tag == "p" or tag in HEADINGS
            is_box = self._open[-1].named or tag in ("div", "section")
            flags = TITLE if open_tags["h1"] else BOX if is_box else 0
            if 3 * self._link_length > 2 * len(text) and not (
                is_prose and (open_tags["article"] or open_tags["main"])
            ):
                flags |= LINKS
            if open_tags["header"] and not (
                tag in HEADINGS and (open_tags["article"] or open_tags["main"])
            ):
                flags |= FURNITURE
            self._blocks.texts.append(text)
            self._blocks.flags.append(flags)
            self._blocks.paths.append(self._open[-1].path)
            self._blocks.containers.append(self._container().number)
        self._pieces, self._link_length = [], 0

    def _container(self) -> _Element:
        """Return the current block's nearest generic container, skipping elements such as lists and quotations."""
        ancestors = self._open[:-8:-1]
        return next(
            (el for el in ancestors[1:] if el.tag in CONTAINER_TAGS), ancestors[0]
        )

    def finish(self) -> Blocks:
        self._end_block()
        while len(self._open) > 1:
            self._pop()
        texts = self._blocks.texts
        flags = self._blocks.flags
        cum_chars = [0, *accumulate(map(len, texts))]
        cum_titles = [0, *accumulate(bool(bits & TITLE) for bits in flags)]

        def is_page_wrapper(el: _Element) -> bool:
            """Check whether `el` wraps the page, as some sites do with a form or an element named after a sidebar."""
            spans_page = (
                cum_titles[el.end] > cum_titles[el.start]
                and 2 * (cum_chars[el.end] - cum_chars[el.start]) > cum_chars[-1]
            )
            return spans_page or el.tag in ("html", "body", "main")

        boilerplate = [
            el
            for el in self._closed
            if (el.named_furniture or el.tag == "form") and not is_page_wrapper(el)
        ]
        boilerplate += [el for el in self._closed if el.tag in BOILERPLATE_TAGS]
        self._mark([(el.start, el.end) for el in boilerplate], FURNITURE)
        cum_content = [
            0,
            *accumulate(
                0 if bits & FURNITURE else len(text)
                for text, bits in zip(texts, flags, strict=True)
            ),
        ]

        def find_primary_element(tag: str) -> list[_Element]:
            """Return at most one `tag` element with content, preferring the page title and then the most text."""
            candidates = [
                el
                for el in self._closed
                if el.tag == tag and cum_content[el.end] > cum_content[el.start]
            ]
            candidates.sort(
                key=lambda el: (
                    cum_titles[el.end] > cum_titles[el.start],
                    cum_content[el.end] - cum_content[el.start],
                )
            )
            return candidates[-1:]

        for main in find_primary_element("main"):
            self._mark([(0, main.start), (main.end, len(texts))], FURNITURE)
        # An article with no title and little of the page's content is a teaser; a nested article is a comment.
        for article in find_primary_element("article"):
            start, end = article.start, article.end
            if (
                cum_titles[end] > cum_titles[start]
                or 4 * (cum_content[end] - cum_content[start]) >= cum_content[-1]
            ):
                self._mark([(start, end)], ARTICLE)
                nested_articles = (
                    el
                    for el in self._closed
                    if el.tag == "article" and start < el.start < end
                )
                self._mark([(el.start, el.end) for el in nested_articles], FURNITURE)
        return self._blocks

    def _mark(self, spans: list[tuple[int, int]], flag: int) -> None:
        max_end = 0
        for start, end in sorted(spans):
            for block in range(max(start, max_end), end):
                self._blocks.flags[block] |= flag
            max_end = max(max_end, end)
