"""Parse an HTML page into text blocks annotated with features of the surrounding markup.

Like a browser, the parser tolerates unclosed tags and unmatched end tags.
"""

import re
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# HTML tags and ARIA roles, grouped by how their content is treated.
_HIDDEN_TEXT_TAGS = "script|style|title|textarea|noscript|iframe"
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu"
    " nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_CONTAINER_TAGS = frozenset("article center div form main section td".split())
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav object select svg template"
    " video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation"
    " search".split()
)
# These start tags implicitly close an open element in the same group.
_SIBLING_TAGS = {"li": "li", "dd": "dd", "dt": "dd", "td": "td", "th": "td", "tr": "tr"}

# Common class and ID keywords that indicate boilerplate or article content.
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising banner breadcrumb breadcrumbs"
    " comment comments consent cookie cookies copyright disqus footer gdpr masthead menu modal nav"
    " navbar navigation newsletter notice pager pagination popup promo related replies reply share"
    " sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
_ARTICLE_NAME = re.compile(
    r"\b(article|entry|post|story)[-_]*(body|content|text)\b", re.I
)
# Classes such as "has-sidebar" or "tag-cookies" describe the page rather than the element.
_DESCRIPTIVE_NAME = re.compile(
    r"(?<!\S)(\S*-)?(has|with|without|no|tag|category)[-_]\S*"
)

_MARKUP = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | (?P<hidden>{_HIDDEN_TEXT_TAGS})(?=[\s/>]) .*? (?:</(?P=hidden)\s*>|\Z)
            | (?P<end>/?) (?P<tag>[a-z][^\s/>]*+)
              (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) (?:>|\Z)
            | [!?/][^>]*+(?:>|\Z) )""",
    re.I | re.S | re.X,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RELEVANT_ATTRIBUTE = re.compile("class|id|itemprop|role|hidden|style")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Very long numeric character references can exceed Python's integer string conversion limit.
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)

# Matches the nesting limit in browsers. More deeply nested text is still kept.
_MAX_DEPTH = 512
# Attribute strings repeat within a site, so hints are cached. These cap cache size and key length.
_KNOWN_ATTRIBUTES, _KNOWN_CHARS = 10_000, 200


@dataclass(slots=True)
class Block:
    text: str
    tag: str
    # Link density: the fraction of the text inside links.
    link_share: float
    # Whether the block is boilerplate, such as a menu, footer, ad or comment.
    furniture: bool
    in_form: bool
    # IDs of the ancestor containers, outermost first; the page root is 0.
    containers: tuple[int, ...]
    # Tag and classes of the innermost container; sections of the same text tend to share these.
    style: str
    # ID of the enclosing element marked as an article, or 0 if there is none.
    article: int


@dataclass(slots=True)
class _Element:
    """An open element and the state inherited by its descendants."""

    tag: str = ""
    block_tag: str = ""
    furniture: bool = False
    in_link: bool = False
    in_form: bool = False
    containers: tuple[int, ...] = (0,)
    style: str = ""
    article: int = 0


def parse_page_blocks(html: str) -> list[Block]:
    """Return non-empty blocks in document order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    position = 0
    for markup in _MARKUP.finditer(html):
        if text := html[position : markup.start()]:
            parser.add_text(text)
        position = markup.end()
        _, is_end_tag, tag, attributes = markup.groups()
        if is_end_tag:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes, position)
    parser.add_text(html[position:])
    parser.end_block()
    return parser.blocks


class _BlockParser:
    def __init__(self):
        self.blocks: list[Block] = []
        self._open = [_Element()]
        self._pieces: list[tuple[str, _Element]] = []

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_OVERLONG_CHAR_REF.sub("\ufffd", text))
        self._pieces.append((text, self._open[-1]))

    def open(self, tag: str, attributes: str, number: int) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            if self._open[-1].block_tag == "p":
                self.close("p")
            enclosing_tag = self._open[-1].block_tag
            if tag in _SIBLING_TAGS and _SIBLING_TAGS[tag] == _SIBLING_TAGS.get(
                enclosing_tag
            ):
                self.close(enclosing_tag)
        elif tag == "br":
            self.add_text(" ")
        is_self_closing = tag in _VOID_TAGS or attributes[-2:] in (
            "/",
            " /",
            '"/',
            "'/",
        )
        if not is_self_closing and len(self._open) < _MAX_DEPTH:
            self._open.append(
                _make_child_element(self._open[-1], tag, attributes, number)
            )

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag == tag:
                del self._open[depth:]
                return
            if tag not in _BLOCK_TAGS and self._open[depth].tag in _CONTAINER_TAGS:
                return

    def end_block(self) -> None:
        if not self._pieces:
            return
        fragments, self._pieces = self._pieces, []
        if len(fragments) == 1:
            [(raw, element)] = fragments
            link_chars = len(raw.strip()) if element.in_link else 0
        else:
            raw, element, link_chars = _joined(fragments)
        # Space is the only whitespace character that ``isprintable`` accepts.
        is_collapsed = raw.isprintable() and "  " not in raw
        if text := raw.strip() if is_collapsed else " ".join(raw.split()):
            context = (
                element.furniture,
                element.in_form,
                element.containers,
                element.style,
                element.article,
            )
            self.blocks.append(
                Block(text, element.block_tag, link_chars / len(text), *context)
            )


def _joined(fragments: list[tuple[str, _Element]]) -> tuple[str, _Element, int]:
    """Merge fragments and return the raw text, starting element and link character count."""
    # Drop inline boilerplate, such as a button in a paragraph, without flagging the whole block.
    content = [fragment for fragment in fragments if not fragment[1].furniture]
    if any(text.strip() for text, _ in content):
        fragments = content
    link_chars = sum(
        [len(text.strip()) for text, element in fragments if element.in_link]
    )
    return "".join([text for text, _ in fragments]), fragments[0][1], link_chars


def _make_child_element(
    parent: _Element, tag: str, attributes: str, number: int
) -> _Element:
    hints = _attribute_hints_cache.get(attributes) or _parse_and_cache_hints(attributes)
    # A header inside an article contains its heading; any other header is site boilerplate.
    is_site_header = (hints.is_header or tag == "header") and not parent.article
    is_boilerplate = (
        parent.furniture
        or hints.furniture
        or is_site_header
        or tag in _BOILERPLATE_TAGS
    )
    is_container = tag in _CONTAINER_TAGS
    is_boilerplate = is_boilerplate and tag not in ("html", "body", "main")
    block_tag = tag if tag in _BLOCK_TAGS else parent.block_tag
    in_link = (
        "href" in attributes.lower()
        if tag == "a"
        else parent.in_link and not is_container
    )
    in_form = parent.in_form or tag == "form"
    containers = (*parent.containers, number) if is_container else parent.containers
    style = f"{tag} {hints.classes}".strip() if is_container else parent.style
    article_id = parent.article or (
        number if hints.is_article_body or tag == "article" else 0
    )
    return _Element(
        tag, block_tag, is_boilerplate, in_link, in_form, containers, style, article_id
    )


class _AttributeHints(NamedTuple):
    furniture: bool = False
    is_header: bool = False
    is_article_body: bool = False
    classes: str = ""


_attribute_hints_cache: dict[str, _AttributeHints] = {}


def _parse_and_cache_hints(attributes: str) -> _AttributeHints:
    hints = _read_attributes(attributes)
    if len(_attribute_hints_cache) >= _KNOWN_ATTRIBUTES:
        _attribute_hints_cache.clear()
    if len(attributes) <= _KNOWN_CHARS:
        _attribute_hints_cache[attributes] = hints
    return hints


def _read_attributes(attributes: str) -> _AttributeHints:
    if not _RELEVANT_ATTRIBUTE.search(attributes.lower()):
        return _AttributeHints()
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(
        values[key] for key in ("class", "id", "itemprop") if key in values
    )
    words = {
        word.lower() for word in _NAME_WORD.findall(_DESCRIPTIVE_NAME.sub("", names))
    }
    is_boilerplate = (
        not words.isdisjoint(_BOILERPLATE_NAMES)
        or values.get("role", "").lower() in _BOILERPLATE_ROLES
        or "hidden" in values
        or values.get("aria-hidden") == "true"
        or bool(_INVISIBLE_STYLE.search(values.get("style", "")))
    )
    is_header = "header" in words and words.isdisjoint(
        ("article", "entry", "post", "story")
    )
    return _AttributeHints(
        is_boilerplate,
        is_header,
        bool(_ARTICLE_NAME.search(names)),
        values.get("class", ""),
    )
