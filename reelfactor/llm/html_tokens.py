"""Tokenize HTML into a sequence of block-level tags and text blocks.

A token is a hash of a tag or text block and its path from the root, so the same tag or text at two
paths yields two tokens. Any string can be parsed: unclosed and unmatched tags are handled as in
browsers.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

import xxhash

# Elements whose content is excluded from the page text.
_SKIPPED_TAGS = "script|style|title|textarea|template|noscript|iframe"
_MARKUP = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | ({_SKIPPED_TAGS})(?=[\s/>]).*?(?:</\1[^>]*+>?|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Too long for a code point, and the longest exceed Python's integer string conversion limit.
_OVERSIZED_CHAR_REFERENCE = re.compile("&#[0-9]{100,};?")

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINERS = frozenset("div section main article center form table tbody tr td".split())
# Tag names, and keywords in class, id and role attributes, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "nav header footer aside form menu dialog button select svg".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement sponsor sponsored promo banner nav navbar navigation menu
    breadcrumb breadcrumbs pagination sidebar complementary header masthead footer contentinfo
    cookie cookies consent notice popup modal newsletter subscribe share social related comment
    comments replies""".split()
)
_BLOCKS = (
    HEADINGS
    | CONTAINERS
    | BOILERPLATE_TAGS
    | frozenset(
        """p ul ol li dl dt dd thead tfoot th caption blockquote pre figure figcaption address
        details summary fieldset hgroup""".split()
    )
)
# Heading-like elements, where the keyword "header" does not indicate boilerplate.
_LABELS = HEADINGS | {"thead", "tr", "th", "caption"}
_BREAKS = frozenset("br hr head body".split())
_VOID = frozenset(
    "area base col embed img input link meta source track wbr html".split()
)
# Maps a start tag to the open elements it implicitly closes, innermost first.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
    "button": (),
    "select": (),
    "svg": (),
}
# Prefixes of class names that describe a state or topic rather than the element, e.g. "has-sidebar".
_MODIFIERS = "has-", "with-", "no-", "is-", "tag-", "category-"
_MAX_CACHED_TAGS = 2**14


class Tag(NamedTuple):
    """A parsed start tag.

    ``label`` combines the tag name with its identifying attributes, and ``marks`` holds its
    boilerplate markers. Anonymous containers are distinguished only by position among siblings.
    """

    name: str
    label: str
    marks: frozenset[str]
    is_anonymous: bool = False


@dataclass(eq=False)
class Role:
    """All elements of a page with the same DOM path.

    ``furniture`` is the nearest ancestor-or-self marked as boilerplate.
    """

    token: int
    tag: Tag
    parent: Role | None = None
    furniture: Role | None = None
    in_article: bool = False
    children: dict[str, Role] = field(default_factory=dict)


class Block(NamedTuple):
    """A text block. ``plain_chars`` is the number of characters outside links."""

    token: int
    role: Role
    text: str
    plain_chars: int


class Page(NamedTuple):
    """A tokenized page. ``roles`` starts with the root and lists parents before their children."""

    tokens: list[int]
    roles: list[Role]
    blocks: list[Block]


class PageParser:
    """Parses HTML into a :class:`Page`.

    If ``hints`` is set, tags such as ``nav`` and class names such as "advert" mark boilerplate.
    """

    def __init__(self, hints: bool = True):
        self._hints = hints
        self._tags: dict[tuple[str, str], Tag | None] = {}

    def parse(self, raw_html: str) -> Page:
        builder = _PageBuilder()
        parts = _MARKUP.split(raw_html.removeprefix("\ufeff"))
        builder.add_text(parts[0])
        tags = zip(parts[2::5], parts[3::5], parts[4::5], parts[5::5], strict=True)
        for slash, name, attributes, text in tags:
            if name:
                name = name.lower()
                if name == "a":
                    builder.in_link = not slash and "href" in attributes.lower()
                if name in _BREAKS:
                    builder.end_block()
                elif slash:
                    builder.close(name)
                elif name == "span" and builder.in_listing:
                    # Syntax highlighting classes such as "comment" do not indicate boilerplate.
                    pass
                elif tag := self._structural(name, attributes):
                    builder.open(tag)
            if text:
                builder.add_text(text)
        return builder.finish()

    def _structural(self, name: str, attributes: str) -> Tag | None:
        """Return the tag if it starts a block or marks boilerplate, or None for inline formatting."""
        cache_key = name, attributes
        if cache_key not in self._tags:
            if len(self._tags) >= _MAX_CACHED_TAGS:
                self._tags.clear()
            self._tags[cache_key] = self._describe(name, attributes)
        return self._tags[cache_key]

    def _describe(self, name: str, attributes: str) -> Tag | None:
        if name in _VOID or (attributes.endswith("/") and name not in CONTAINERS):
            return None
        attr_values = {
            key: "".join(value)
            for key, *value in _ATTRIBUTE.findall(attributes.lower())
        }
        identifiers = " ".join(
            attr_values.get(key, "") for key in ("id", "class", "role")
        ).split()
        words = re.findall(
            "[a-z]+", " ".join(n for n in identifiers if not n.startswith(_MODIFIERS))
        )
        marks = frozenset()
        if self._hints:
            marks = _BOILERPLATE_WORDS.intersection(words) | (BOILERPLATE_TAGS & {name})
        if name in _LABELS:
            marks -= {"header"}
        if "hidden" in attr_values or re.search(
            r"display:\s*none", attr_values.get("style", "")
        ):
            marks |= {"hidden"}
        # Strip long numbers, which are usually page IDs ("post-1234"). Short ones identify columns.
        label = re.sub("[0-9]{3,}", "", " ".join([name, *identifiers, *sorted(marks)]))
        is_anonymous = label in ("div", "table", "tr", "td")
        return (
            Tag(name, label, marks, is_anonymous) if name in _BLOCKS or marks else None
        )


class _PageBuilder:
    def __init__(self) -> None:
        root = Role(0, Tag("", "", frozenset()))
        self.in_link = False
        self._page = Page([root.token], [root], [])
        self._open = [root]
        self._anonymous_children = [0]
        self._open_names: Counter[str] = Counter()
        self._texts: list[str] = []
        self._link_chars = 0
        self._leaf_start: int | None = None

    @property
    def in_listing(self) -> bool:
        return self._open_names["pre"] > 0

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_OVERSIZED_CHAR_REFERENCE.sub("\ufffd", text))
        self._texts.append(text)
        self._link_chars += self.in_link and len(text)

    def end_block(self) -> None:
        if not self._texts:
            return
        if text := " ".join("".join(self._texts).split()):
            role = self._open[-1]
            plain_chars = max(len(text) - self._link_chars, 0)
            block = Block(_hash_token(text, role.token), role, text, plain_chars)
            self._page.blocks.append(block)
            self._page.tokens.append(block.token)
        self._texts, self._link_chars = [], 0

    def open(self, tag: Tag) -> None:
        self.end_block()
        if tag.name in _BLOCKS:
            while self._open[-1].tag.name in _IMPLIED_END_TAGS.get(tag.name, ("p",)):
                self._pop()
        if tag.is_anonymous:
            self._anonymous_children[-1] += 1
            tag = tag._replace(label=f"{tag.label}#{self._anonymous_children[-1]}")
        parent = self._open[-1]
        role = parent.children.get(tag.label) or self._new_role(tag, parent)
        self._open.append(role)
        self._anonymous_children.append(0)
        self._open_names[tag.name] += 1
        self._page.tokens.append(role.token)
        self._leaf_start = len(self._page.tokens)

    def close(self, name: str) -> None:
        if self._open_names[name]:
            self.end_block()
            while self._pop() != name:
                continue
        elif name in _BLOCKS:
            self.end_block()

    def finish(self) -> Page:
        self.end_block()
        while self._open:
            self._pop()
        return self._page

    def _new_role(self, tag: Tag, parent: Role) -> Role:
        in_article = parent.in_article or tag.name in ("article", "main")
        token = _hash_token(f"<{tag.label}", ~parent.token)
        role = Role(token, tag, parent, parent.furniture, in_article)
        # A nested <article> is treated as a user comment, and therefore as boilerplate.
        if tag.marks or (tag.name == "article" and self._open_names["article"]):
            role.furniture = role
        if (
            tag.name in HEADINGS
            and role.furniture
            and _is_article_header(role.furniture)
        ):
            role.furniture = role.furniture.parent.furniture
        parent.children[tag.label] = role
        self._page.roles.append(role)
        return role

    def _pop(self) -> str:
        role = self._open.pop()
        self._anonymous_children.pop()
        self._open_names[role.tag.name] -= 1
        # Emit a leaf's end tag before its text, so a template paragraph does not break the nesting
        # of its sibling paragraphs.
        self._page.tokens.insert(
            self._leaf_start or len(self._page.tokens), ~role.token
        )
        self.in_link, self._leaf_start = False, None
        return role.tag.name


def _is_article_header(role: Role) -> bool:
    """Return whether an element marked as boilerplate is an article header, not a site header."""
    belongs_to_article = role.in_article or re.search(
        "article|post|entry|story", role.tag.label
    )
    return bool(belongs_to_article) and role.tag.marks == {"header"}


def _hash_token(text: str, seed: int) -> int:
    """Return a signed 64-bit hash that fits Spark's bigint type."""
    return xxhash.xxh3_64_intdigest(text.encode(), seed % 2**64) - 2**63
