"""HTML tokenizer that produces a balanced stream of block-level tags and text blocks.

Inline tags do not split text and are not emitted, so unclosed ones are harmless. Scripts, styles, comments and inline
elements that are hidden or ads are skipped. Missing end tags are inserted, and unmatched end tags are ignored.
"""

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# Element names from the HTML standard, grouped by how they are parsed and rendered.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup li main menu nav ol p pre search section summary table td th tr ul""".split()
)
WIDGET_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
_RAW_TEXT_TAGS = "script|style|title|textarea|noscript|iframe|noframes"
# Each start tag implicitly closes an open element in the first set, unless one in the second set lies between them.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}

# Keywords in a class, id or role attribute that identify ads.
ADVERT_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts promo sponsor sponsored".split()
)
# Classes like `has-sidebar` or `comments-open` describe an element's context or topic, not the element itself.
_MODIFIER_CLASS = re.compile(
    r"^(?:has|with|no|tag|category)-|-(?:open|closed|enabled|disabled)$", re.IGNORECASE
)
# Most inline tags are links, so skip attribute parsing unless one of these attributes is present.
_RELEVANT_ATTRIBUTE = re.compile(r"\b(?:class|id|role|style|hidden)\b", re.IGNORECASE)

# Elements that are nested deeper than this become siblings, as in browsers.
_MAX_DEPTH = 64
_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | (?P<raw>{_RAW_TEXT_TAGS})(?=[\s/>]) (?:[^>]*/>|.*?(?:</(?P=raw)\s*>|\Z))
            | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)
            | [!?/][^>]*(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,}")


class StartTag(NamedTuple):
    """An HTML start tag and its attributes."""

    tag: str
    attributes: dict[str, str]

    @property
    def names(self) -> list[str]:
        return " ".join(
            self.attributes.get(name, "") for name in ("class", "id", "role")
        ).split()

    @property
    def words(self) -> set[str]:
        """The lowercased words in the class, id and role values, excluding modifier classes."""
        semantic_names = " ".join(
            name for name in self.names if not _MODIFIER_CLASS.search(name)
        )
        return {
            word.lower()
            for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])", semantic_names)
        }

    @property
    def hidden(self) -> bool:
        style = self.attributes.get("style", "").replace(" ", "").lower()
        return (
            "hidden" in self.attributes
            or "display:none" in style
            or "visibility:hidden" in style
        )


class TextBlock(NamedTuple):
    """A block's decoded, whitespace-normalized text and the number of its characters that are inside links."""

    text: str
    link_chars: int


def tokenize(html: str) -> Iterator[StartTag | TextBlock | None]:
    """Yield the page's tokens. `None` closes the most recently opened element."""
    stack: list[str] = []
    parts, link_chars, in_link, pos = [], 0, False, 0
    # Open inline elements in the current block, by tag: the start of the text to remove, or None to keep the text.
    open_inline: dict[str, list[tuple[int, int] | None]] = {}
    for match in _MARKUP.finditer(html):
        if match.start() > pos:
            parts.append(html[pos : match.start()])
            link_chars += in_link * len(parts[-1].strip())
        pos = match.end()
        _, is_end, tag, attributes = match.groups()
        tag = tag and tag.lower()
        if tag == "a":
            in_link = not is_end and "href" in attributes.lower()
        if tag == "br" or tag == "hr":
            parts.append(" ")
        elif tag in _BLOCK_TAGS or tag in WIDGET_TAGS:
            if parts and (text := _text(parts, link_chars)):
                yield text
            parts, link_chars, open_inline = [], 0, {}
            depth = (
                _depth_after_end(stack, tag)
                if is_end
                else _depth_before_start(stack, tag)
            )
            # An unclosed link ends with its paragraph.
            in_link = in_link and "p" not in stack[depth:]
            while len(stack) > depth:
                stack.pop()
                yield None
            if not is_end and not (tag in WIDGET_TAGS and attributes.endswith("/")):
                stack.append(tag)
                yield _parse_start_tag(tag, attributes)
        elif tag and not is_end:
            open_inline.setdefault(tag, []).append(
                (len(parts), link_chars)
                if _is_hidden_or_advert(tag, attributes)
                else None
            )
        elif open_inline.get(tag) and (start := open_inline[tag].pop()):
            n_parts, link_chars = start
            del parts[n_parts:]
    if text := _text([*parts, html[pos:]], link_chars):
        yield text
    yield from [None] * len(stack)


def _parse_start_tag(tag: str, attributes: str) -> StartTag:
    pairs = _ATTRIBUTE.findall(attributes) if attributes else ()
    return StartTag(tag, {name.lower(): "".join(value) for name, *value in pairs})


def _is_hidden_or_advert(tag: str, attributes: str) -> bool:
    if not (attributes and _RELEVANT_ATTRIBUTE.search(attributes)):
        return False
    element = _parse_start_tag(tag, attributes)
    return element.hidden or not ADVERT_WORDS.isdisjoint(element.words)


def _text(parts: list[str], link_chars: int) -> TextBlock | None:
    decoded = [
        unescape(_OVERLONG_REFERENCE.sub("&#0", part)) if "&" in part else part
        for part in parts
    ]
    text = " ".join("".join(decoded).split())
    return TextBlock(text, min(link_chars, len(text))) if text else None


def _depth_after_end(stack: list[str], tag: str) -> int:
    for depth in reversed(range(len(stack))):
        if stack[depth] == tag or (
            tag in HEADING_TAGS and stack[depth] in HEADING_TAGS
        ):
            return depth
    return len(stack)


def _depth_before_start(stack: list[str], tag: str) -> int:
    if tag in _IMPLIED_END_TAGS:
        tags_to_close, scope_boundaries = _IMPLIED_END_TAGS[tag]
        for depth in reversed(range(len(stack))):
            if stack[depth] in tags_to_close:
                return depth
            if stack[depth] in scope_boundaries:
                break
    closes_current = (
        bool(stack)
        and tag in _BLOCK_TAGS
        and (stack[-1] == "p" or stack[-1] in HEADING_TAGS)
    )
    return min(len(stack) - closes_current, _MAX_DEPTH - 1)
