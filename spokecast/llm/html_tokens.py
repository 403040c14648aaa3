"""Tokenise HTML pages for template inference.

A token is the start or end of a block-level element, or a block of text. Its hash includes the
path of ancestor elements, so the same tag in two contexts yields two different tokens. Unclosed
elements are closed as a browser would close them, so every token stream is well nested.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from enum import IntEnum
from functools import lru_cache
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# HTML tags grouped by their role in text extraction.
_SECTION_TAGS = frozenset({"center", "details", "section", "td"})
_BOILERPLATE_TAGS = frozenset(
    {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
)
_CONTAINER_TAGS = frozenset(
    {"article", "div", "fieldset", "main", *_SECTION_TAGS, *_BOILERPLATE_TAGS}
)
_PARAGRAPH_TAGS = frozenset(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup legend li ol p pre "
    "summary table tbody tfoot th thead tr ul".split()
)
_BREAK_TAGS = frozenset({"br", "hr"})
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_CONTROL_TAGS = frozenset(
    {"audio", "button", "canvas", "label", "object", "select", "svg", "video"}
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# A class, id or role marks an element as boilerplate if it contains only these words, ignoring neutral ones.
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    "alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog "
    "disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager pagination popup "
    "promo related replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar "
    "widget".split()
)
_NEUTRAL_WORDS = frozenset(
    "area articles bar block bottom box buttons container form inline left links list main page posts reader right "
    "section site slot top unit user wrap wrapper".split()
)
# Modifier classes describe a state or a topic rather than the element itself.
_MODIFIER = re.compile(r"(?:^|[-_])(?:has|no|with|without)[-_]|^(?:tag|category)-")

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|iframe|template)(?=[\s>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_FIRST_FORM = re.compile(
    r"<form\b[^>]*+>?(.*?)(?:</form|\Z)", re.IGNORECASE | re.DOTALL
)
_CONTENT_TAG = re.compile(r"<(?:article|h1|main)[\s>]", re.IGNORECASE)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SERIAL_NUMBER = re.compile(r"(?<=[-_])\d+\b|\d{3,}")


class TokenKind(IntEnum):
    """Token type. Values below ``END`` are element starts, and values above it are text blocks.

    ``PART`` is a subdivision of the content, such as a section or table cell. ``FURNITURE`` is an
    element that the markup identifies as boilerplate.
    """

    ARTICLE = 0
    CONTAINER = 1
    PART = 2
    FURNITURE = 3
    PARAGRAPH = 4
    END = 5
    PROSE = 6
    TITLE = 7
    LINKS = 8


@dataclass
class TokenisedPage:
    """Parallel lists of each token's hash, ``TokenKind`` and text (empty for element starts and ends)."""

    tokens: list[int] = field(default_factory=list)
    kinds: list[int] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)


class _Element(NamedTuple):
    name: str
    path: int
    is_block: bool
    muted: bool


def tokenise(html: str) -> TokenisedPage:
    """Tokenise an HTML page, tolerating malformed markup.

    Every visible text block yields a token, regardless of its element. Text in scripts, styles, controls,
    hidden elements and inline adverts is skipped. Character references are decoded, and whitespace is
    collapsed and trimmed.
    """
    tokeniser = _PageTokeniser()
    parts = _MARKUP.split(_unwrap_page_form(html.removeprefix("\ufeff")))
    for text, closing, name, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text:
            tokeniser.text(text)
        if closing:
            tokeniser.end(name.lower())
        elif name:
            tokeniser.start(name.lower(), attributes)
    tokeniser.text(parts[-1])
    return tokeniser.finish()


def _unwrap_page_form(html: str) -> str:
    """Remove the page-wide form tag that some frameworks add, so the content is not treated as boilerplate."""
    form = _FIRST_FORM.search(html)
    return (
        html[: form.start()] + html[form.start(1) :]
        if form and _CONTENT_TAG.search(form[1])
        else html
    )


@lru_cache(maxsize=2**12)
def _describe_element(name: str, attributes: str) -> tuple[bytes, TokenKind, bool]:
    """Return an element's signature, its token kind (used only for blocks) and whether to suppress its text."""
    attrs = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    labels = _SERIAL_NUMBER.sub(
        "", " ".join(attrs.get(key, "") for key in ("id", "class", "role"))
    ).split()
    labels = [label for label in labels if not _MODIFIER.search(label)]
    hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    )
    is_inline = name not in _CONTAINER_TAGS and name not in _PARAGRAPH_TAGS
    suppress_text = (
        bool(hidden)
        or name in _CONTROL_TAGS
        or is_inline
        and not _ADVERT_WORDS.isdisjoint(labels)
    )
    return (
        " ".join([name, *labels]).encode(),
        _classify_element(name, labels),
        suppress_text,
    )


def _classify_element(name: str, labels: list[str]) -> TokenKind:
    if name == "article":
        return TokenKind.ARTICLE
    word_sets = (
        {word.lower() for word in _NAME_WORD.findall(label)} - _NEUTRAL_WORDS
        for label in labels
    )
    if (
        name in _BOILERPLATE_TAGS
        or name not in ("main", "h1")
        and any(words and words <= _BOILERPLATE_WORDS for words in word_sets)
    ):
        return TokenKind.FURNITURE
    return (
        TokenKind.PART
        if name in _SECTION_TAGS
        else TokenKind.CONTAINER if name in _CONTAINER_TAGS else TokenKind.PARAGRAPH
    )


class _PageTokeniser:
    """Tracks the stack of open elements and collects a page's tokens."""

    def __init__(self):
        self._page = TokenisedPage()
        self._open = [_Element("", 0, True, False)]
        self._open_names = Counter()
        self._shown: list[str] = []
        self._has_prose = False

    def text(self, raw_text: str) -> None:
        if not self._open[-1].muted:
            self._shown.append(unescape(raw_text))
            self._has_prose = (
                self._has_prose or not self._open_names["a"] and bool(raw_text.strip())
            )

    def start(self, name: str, attributes: str) -> None:
        is_block = name in _CONTAINER_TAGS or name in _PARAGRAPH_TAGS
        if is_block or name in _BREAK_TAGS:
            self._end_text()
        is_self_closing = not is_block and f" {attributes}".endswith((" /", '"/', "'/"))
        if name in _BREAK_TAGS or name in _IGNORED_TAGS or is_self_closing:
            return
        if is_block:
            self._end_implied_by(name)
        elif name == "a":
            self.end("a")
        signature, kind, suppress_text = _describe_element(name, attributes)
        parent = self._open[-1]
        path = (
            xxh3_64_intdigest(signature, parent.path) >> 1 if is_block else parent.path
        )
        self._open.append(
            _Element(
                name, path, is_block, suppress_text or parent.muted and name != "main"
            )
        )
        self._open_names[name] += 1
        if is_block:
            self._add(path, kind)

    def end(self, name: str) -> None:
        if not self._open_names[name]:
            return
        is_block = name in _CONTAINER_TAGS or name in _PARAGRAPH_TAGS
        while (is_block or not self._open[-1].is_block) and self._pop() != name:
            pass

    def finish(self) -> TokenisedPage:
        while len(self._open) > 1:
            self._pop()
        self._end_text()
        return self._page

    def _end_implied_by(self, name: str) -> None:
        self.end("p")
        if name in _IMPLIED_END_TAGS:
            while (
                block := next(elem for elem in reversed(self._open) if elem.is_block)
            ).name in _IMPLIED_END_TAGS[name]:
                self.end(block.name)

    def _pop(self) -> str:
        element = self._open[-1]
        if element.is_block:
            self._end_text()
            self._add(element.path ^ 1, TokenKind.END)
        self._open_names[element.name] -= 1
        return self._open.pop().name

    def _end_text(self) -> None:
        if self._shown and (text := " ".join("".join(self._shown).split())):
            kind = (
                TokenKind.TITLE
                if self._open_names["h1"]
                else TokenKind.PROSE if self._has_prose else TokenKind.LINKS
            )
            self._add(
                xxh3_64_intdigest(text.encode(), self._open[-1].path ^ 1) >> 1,
                kind,
                text,
            )
        self._shown, self._has_prose = [], False

    def _add(self, token: int, kind: TokenKind, text: str = "") -> None:
        self._page.tokens.append(token)
        self._page.kinds.append(kind)
        self._page.texts.append(text)
