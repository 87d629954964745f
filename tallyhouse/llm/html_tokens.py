"""Tokenize an HTML page into a tree in which every group of tokens is balanced.

Only the page structure is kept: block-level tags and the text blocks between them. Inline markup is
flattened into its text. Like a browser, the parser tolerates unclosed tags.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

TEXT = "#text"
# Alignment is recursive, so a container that exceeds both the depth and the height limit is replaced by its
# children. Flattening happens after the container is parsed, once its tags are matched and boilerplate is flagged.
_MAX_DEPTH, _MAX_HEIGHT = 80, 20

_TOKEN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?![\w-]).*?(?:</\1\s*>|\Z)
           | [!?][^>]*(?:>|\Z)
           | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Truncate to eight digits: that is already outside Unicode, and Python rejects integers with thousands of digits.
_NUMERIC_CHAR_REFERENCE = re.compile("&#0*([0-9]{1,8})[0-9]*")

# HTML element categories.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd label mark nobr picture q ruby s samp "
    "small source span strike strong sub sup time tt u var wbr button select svg".split()
)
_VOID_TAGS = frozenset(
    "area base col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_TAGS = frozenset("html head body".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Unknown elements inside these tags are treated as inline.
_TEXT_CONTAINER_TAGS = HEADING_TAGS | frozenset(
    "caption dd dt figcaption li p pre td th".split()
)
# Inline elements whose content is never extracted as text, even if it contains block elements.
_WIDGET_TAGS = frozenset("audio button canvas object select svg template video".split())
_BOILERPLATE_TAGS = _WIDGET_TAGS | frozenset(
    "aside dialog footer form header menu nav".split()
)
# The open elements each start tag implicitly closes. Paragraphs and headings are closed by any block tag.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}
# Words in a class, id or role that indicate boilerplate around an article.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright disclaimer footer header masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply share sharing side sidebar social sponsor "
    "sponsored subscribe toolbar widget".split()
)
# Generic words that only identify an element as a container.
_CONTAINER_WORDS = frozenset(
    "area bar block box container list section slot wrapper".split()
)
# Classes that describe an element's topics or neighbours rather than its role.
_INCIDENTAL_CLASS = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_FRAGMENT_LINK = re.compile(r"""href\s*=\s*["']?#""", re.IGNORECASE)


@dataclass(slots=True)
class Element:
    """A block-level element or a text block.

    `key` is the token compared during alignment. `marginal` is true if the markup identifies the element as
    boilerplate. `chars` and `has_title` are aggregated over its non-boilerplate content. `height` is the
    number of nesting levels below it in the original markup.
    """

    tag: str
    key: str
    marginal: bool = False
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    has_title: bool = False
    height: int = 0
    children: list["Element"] = field(default_factory=list)


def _extract_layout_names(tag: str, attribute_values: dict[str, str]) -> str:
    """Return the classes, id and role that describe an element's place in the layout.

    Heading and section ids are often text slugs, such as `side-effects`. Heading ids are ignored, and section ids
    are reduced to their last non-generic word.
    """
    identifier = "" if tag in HEADING_TAGS else attribute_values.get("id", "")
    if tag == "section":
        identifier = "".join(
            [
                word
                for word in re.findall("[a-z]+", identifier)
                if word not in _CONTAINER_WORDS
            ][-1:]
        )
    return " ".join(
        [
            _INCIDENTAL_CLASS.sub("", attribute_values.get("class", "")),
            identifier,
            attribute_values.get("role", ""),
        ]
    )


def _parse_start_tag(
    tag: str, attributes: str, use_layout_names: bool = True
) -> Element:
    """Build an element from a start tag.

    Names containing digits are excluded from the key, since they usually identify a page rather than its layout.
    """
    if not attributes:
        return Element(tag, tag, tag in _BOILERPLATE_TAGS)
    attribute_values = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    names = _extract_layout_names(tag, attribute_values) if use_layout_names else ""
    boilerplate_words = _BOILERPLATE_WORDS.intersection(re.findall("[a-z]+", names))
    if tag in ("tr", "th", "thead"):
        boilerplate_words -= {"header"}
    is_hidden = "hidden" in attribute_values or "display:none" in attribute_values.get(
        "style", ""
    ).replace(" ", "")
    is_boilerplate = is_hidden or tag in _BOILERPLATE_TAGS or bool(boilerplate_words)
    return Element(
        tag,
        ".".join([tag, *re.findall(r"(?<!\S)[^\s\d]+(?!\S)", names)]),
        is_boilerplate,
    )


class _PageParser:
    def __init__(self):
        self.open = [Element("page", "page")]
        self._pending: list[str] = []
        self._link_chars = 0
        self._in_link = False
        self._muted: list[str] = []
        self._n_open: Counter[str] = Counter()
        self._n_muted: Counter[str] = Counter()

    def text(self, text: str) -> None:
        if not self._muted:
            self._pending.append(
                unescape(_NUMERIC_CHAR_REFERENCE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._link_chars += len(text.strip()) if self._in_link else 0

    def tag(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        if tag == "br":
            self.text(" ")
        elif self._muted and self._stays_muted(tag, is_end_tag):
            self._skip(tag, is_end_tag, attributes)
        elif self._is_inline(tag):
            self._inline(tag, is_end_tag, attributes)
        else:
            self._block(tag, is_end_tag, attributes)

    def _is_open(self, tag: str) -> bool:
        return self._n_open[tag] > 0

    def _is_inline(self, tag: str) -> bool:
        return tag in _INLINE_TAGS or (
            tag not in _BLOCK_TAGS
            and self.open[-1].tag in _TEXT_CONTAINER_TAGS
            and not self._is_open(tag)
        )

    def _stays_muted(self, tag: str, is_end_tag: bool) -> bool:
        """Return whether the tag is still inside the element being skipped.

        An unclosed skipped element ends at the next block tag; an unclosed widget ends with its enclosing block.
        """
        if self._muted[0] in _WIDGET_TAGS:
            return not is_end_tag or self._n_muted[tag] > 0 or not self._is_open(tag)
        return self._is_inline(tag)

    def _mute(self, tag: str) -> None:
        self._muted.append(tag)
        self._n_muted[tag] += 1

    def _skip(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        if is_end_tag and (n_muted := self._n_muted[tag]):
            while self._n_muted[tag] == n_muted:
                self._n_muted[self._muted.pop()] -= 1
        elif not is_end_tag and tag not in _VOID_TAGS and not attributes.endswith("/"):
            self._mute(tag)

    def _inline(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        """Handle an inline tag.

        Heading anchors do not count as links. Classes in code blocks are syntax highlighting and are ignored.
        """
        is_anchor = (
            tag == "a"
            and self.open[-1].tag in HEADING_TAGS
            and bool(_FRAGMENT_LINK.search(attributes))
        )
        has_content = (
            not is_end_tag and tag not in _VOID_TAGS and not attributes.endswith("/")
        )
        if (
            has_content
            and _parse_start_tag(
                tag, attributes, not is_anchor and not self._is_open("pre")
            ).marginal
        ):
            self._mute(tag)
        elif tag == "a":
            self._in_link = (
                not is_end_tag and not is_anchor and "href" in attributes.lower()
            )

    def _block(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        self.end_text()
        if is_end_tag:
            if self._is_open(tag):
                self.close_down_to(
                    next(
                        i
                        for i in reversed(range(len(self.open)))
                        if self.open[i].tag == tag
                    )
                )
            return
        while (
            (open_tag := self.open[-1].tag) == "p"
            or open_tag in HEADING_TAGS
            or open_tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self.close_down_to(len(self.open) - 1)
        if tag not in _VOID_TAGS and tag not in _IMPLIED_TAGS:
            self.open.append(_parse_start_tag(tag, attributes))
            self._n_open[tag] += 1

    def end_text(self) -> None:
        self._muted.clear()
        self._n_muted.clear()
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                self._attach(
                    Element(
                        TEXT,
                        TEXT,
                        False,
                        text,
                        len(text),
                        min(self._link_chars, len(text)),
                    )
                )
            self._pending, self._link_chars = [], 0

    def close_down_to(self, depth: int) -> None:
        while len(self.open) > depth:
            element = self.open.pop()
            self._n_open[element.tag] -= 1
            element.has_title |= element.tag == "h1" and element.chars > 0
            if element.key in ("div", "td", "section") and element.children:
                # Distinguish unnamed containers by the tag of their first child.
                element.key += ">" + element.children[0].tag
            if element.marginal and _wraps_article(
                element, self.open[-1], self._n_open
            ):
                element.marginal = False
            if element.marginal:
                element.key = "!" + element.key
            if len(self.open) == _MAX_DEPTH - 1:
                element.children = list(_flatten_children(element))
            self._in_link = False
            self._attach(element)

    def _attach(self, element: Element) -> None:
        parent = self.open[-1]
        parent.children.append(element)
        parent.height = max(parent.height, element.height + 1)
        if not element.marginal:
            parent.chars += element.chars
            parent.has_title |= element.has_title


def _flatten_children(element: Element) -> Iterator[Element]:
    """Yield children in document order, flattening non-boilerplate containers that exceed `_MAX_HEIGHT`."""
    stack = element.children[::-1]
    while stack:
        child = stack.pop()
        if child.marginal or child.height <= _MAX_HEIGHT:
            yield child
        else:
            stack.extend(reversed(child.children))


def _contains_tag(element: Element, tag: str) -> bool:
    stack = [element]
    while stack and stack[-1].tag != tag:
        stack.extend([child for child in stack.pop().children if not child.marginal])
    return bool(stack)


def _wraps_article(element: Element, parent: Element, ancestors: Counter[str]) -> bool:
    """Return whether a boilerplate flag is a false positive, as on an article's header or a form wrapping the page."""
    is_section_header = element.tag == "header" and parent.tag in ("article", "section")
    if is_section_header and any(
        child.tag in HEADING_TAGS for child in element.children
    ):
        return True
    if not element.has_title:
        return element.tag == "main" or any(
            child.tag == "main" for child in element.children
        )
    if ancestors["article"] or ancestors["main"]:
        return True
    return element.tag in ("article", "main") or (
        element.tag in ("div", "form")
        and (_contains_tag(element, "article") or element.chars > 1000)
    )


def parse_page(html: str | None) -> Element:
    """Parse a page into an element tree, decoding character references and collapsing whitespace."""
    parser = _PageParser()
    tokens = _TOKEN.split(html or "")
    parser.text(tokens[0])
    for slash, tag, attributes, text in zip(
        tokens[2::5], tokens[3::5], tokens[4::5], tokens[5::5]
    ):
        if tag:
            parser.tag(tag.lower(), bool(slash), attributes)
        if text:
            parser.text(text)
    parser.end_text()
    parser.close_down_to(1)
    return parser.open[0]
