"""Wrapper induction: infer a union-free regular expression that describes the pages of one site.

Based on RoadRunner (Crescenzi, Mecca and Merialdo, 2001). A page's tokens form a wrapper that matches only that page.
Aligning it with the next page generalises it: mismatched texts become a slot, unmatched terms that repeat their
neighbours become a repeated group, and other unmatched terms become optional. Two wrappers align in the same way as
two pages, so each task can induce a wrapper from its own pages and the results can be merged.
"""

import json
import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from difflib import SequenceMatcher

from holdfast.llm.html_tokens import (
    ADVERT_WORDS,
    HEADING_TAGS,
    WIDGET_TAGS,
    StartTag,
    TextBlock,
)

TEXT = "#text"

# Tags, and keywords in a class, id or role, that identify the boilerplate around an article.
_BOILERPLATE_TAGS = WIDGET_TAGS | frozenset(
    "aside dialog footer form header menu nav search".split()
)
_COMMENT_WORDS = frozenset("comment comments replies reply".split())
_LAYOUT_WORDS = frozenset(
    """alert banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies dialog disclaimer discussion
    foot footer login masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup
    recommended related search share sharing side sidebar signup social subscribe toolbar topbar widget""".split()
)
_BOILERPLATE_WORDS = ADVERT_WORDS | _COMMENT_WORDS | _LAYOUT_WORDS
# Elements that typically repeat. They are collapsed into repeated groups even without an alignment mismatch.
_FLOW_CONTENT_TAGS = HEADING_TAGS | frozenset(
    [TEXT, *"blockquote dd dl dt figure li ol p pre section ul".split()]
)
# Sibling lists longer than this are collapsed in the same way.
_LONG_LIST_THRESHOLD = 16
_MAX_GROUP_LENGTH = 16


@dataclass(slots=True, eq=False)
class Term:
    """A node in a wrapper tree: either an element with its child terms, or a text node.

    `furniture` flags boilerplate. `repeats` holds the lengths, in terms, of the repeated groups that end at this term.
    `n` is the occurrence count and `chars` the total text length. `constant` is the checksum of a text (or of the whole
    page, at the root) that was identical in every occurrence; a text without one is a slot. In a single-page wrapper,
    `blocks` holds the indices of the page's text blocks that this term matches.
    """

    tag: str
    name: str = ""
    furniture: bool = False
    optional: bool = False
    repeats: Sequence[int] = ()
    n: int = 1
    chars: int = 0
    link_chars: int = 0
    constant: int | None = None
    children: list["Term"] = field(default_factory=list)
    blocks: list[int] = field(default_factory=list)

    @property
    def label(self) -> tuple[str, str, bool]:
        return self.tag, self.name, self.furniture

    def walk(self) -> Iterator["Term"]:
        """Yield this term and its descendants in pre-order."""
        stack = [self]
        while stack:
            yield (term := stack.pop())
            stack += reversed(term.children)

    def __str__(self) -> str:
        """Render the term as an expression, such as `<div>(<h2>#slot</h2>)?(<p>#slot</p>)+</div>`."""
        if self.tag == TEXT:
            return "#slot" if self.constant is None else "#fixed"
        parts = [
            f"({child})?" if child.optional else str(child) for child in self.children
        ]
        for end, child in enumerate(self.children):
            for length in child.repeats:
                parts[end + 1 - length] = "(" + parts[end + 1 - length]
                parts[end] += ")+"
        return f"<{self.tag}{'.' * bool(self.name)}{self.name}>{''.join(parts)}</{self.tag}>"


def build_page_wrapper(
    tokens: Iterable[StartTag | TextBlock | None], texts: list[str] | None = None
) -> Term:
    """Build the wrapper for one page. If `texts` is given, append the page's texts and store their indices in the terms."""
    stack, start_tags = [Term("body", constant=0)], {}
    for token in tokens:
        if token is None:
            closed = stack.pop()
            closed.children = _collapse_repeats(closed.children)
        elif isinstance(token, StartTag):
            stack.append(_make_element_term(token))
            stack[-2].children.append(stack[-1])
            start_tags[stack[-1]] = token
        else:
            for element in stack[-2:] if stack[-1].tag in HEADING_TAGS else ():
                if element.furniture and _is_anchor(start_tags[element], token.text):
                    tag, attributes = start_tags[element]
                    element.furniture = _is_boilerplate(
                        StartTag(tag, attributes | {"id": ""})
                    )
            checksum = zlib.crc32(token.text.encode())
            term = Term(
                TEXT,
                chars=len(token.text),
                link_chars=token.link_chars,
                constant=checksum,
            )
            stack[-1].children.append(term)
            stack[0].constant = zlib.crc32(checksum.to_bytes(4), stack[0].constant)
            if texts is not None:
                term.blocks.append(len(texts))
                texts.append(token.text)
    stack[0].children = _collapse_repeats(stack[0].children)
    return stack[0]


def generalize(wrapper: Term, sample: Term) -> Term:
    """Generalise `wrapper` in place to also match whatever `sample` does. Takes ownership of the sample's terms."""
    wrapper.optional |= sample.optional
    wrapper.n += sample.n
    wrapper.chars += sample.chars
    wrapper.link_chars += sample.link_chars
    wrapper.blocks += sample.blocks
    if wrapper.constant != sample.constant:
        wrapper.constant = None
    if not wrapper.children and not sample.children:
        return wrapper

    groups = [
        *_iter_repeat_groups(wrapper.children),
        *_iter_repeat_groups(sample.children),
    ]
    merged = []
    positions = {}
    unmatched_sets = (set(), set())
    for left, right in align(wrapper.children, sample.children):
        positions[left] = positions[right] = len(merged)
        merged.append(generalize(left, right) if left and right else left or right)
        if not (left and right) and not merged[-1].optional:
            merged[-1].optional = True
            unmatched_sets[left is None].add(merged[-1])
    _set_repeat_groups(
        merged, [(positions[first], positions[last]) for first, last in groups]
    )
    wrapper.children = _collapse_repeats(merged, unmatched_sets)
    return wrapper


def align(left: list[Term], right: list[Term]) -> list[tuple[Term | None, Term | None]]:
    """Align two term sequences, pairing unmatched terms with None. Structural matches take priority over label matches."""
    if [term.label for term in left] == [term.label for term in right]:
        return list(zip(left, right))
    return list(
        _align_by_keys(left, right, [_structural_signature, lambda term: term.label])
    )


def match_terms(page: Term, wrapper: Term) -> Iterator[tuple[Term, Term]]:
    """Yield a (page term, wrapper term) pair for each page term that has a match in the site's wrapper."""
    yield page, wrapper
    for matched, term in align(wrapper.children, page.children):
        # An unaligned page term may be a later repetition of one of the wrapper's repeated groups.
        if term and (
            matched := matched
            or next(
                (other for other in wrapper.children if _are_similar(other, term)), None
            )
        ):
            yield from match_terms(term, matched)


def prune(wrapper: Term, max_terms: int) -> int:
    """Remove the least frequent terms until at most `max_terms` remain, and return the remaining count."""
    terms = list(wrapper.walk())
    if len(terms) > max_terms:
        retained = set(sorted(terms, key=lambda term: -term.n)[:max_terms])
        for term in terms:
            positions = {
                child: index
                for index, child in enumerate(
                    child for child in term.children if child in retained
                )
            }
            groups = [
                (positions[first], positions[last])
                for first, last in _iter_repeat_groups(term.children)
                if {first, last} <= retained
            ]
            term.children = list(positions)
            _set_repeat_groups(term.children, groups)
    return min(len(terms), max_terms)


def dumps(wrapper: Term) -> bytes:
    """Serialise the wrapper to compressed JSON. The output contains no page text."""

    def to_list(term: Term) -> list:
        fields = (
            term.optional,
            term.repeats,
            term.n,
            term.chars,
            term.link_chars,
            term.constant,
        )
        return [*term.label, *fields, list(map(to_list, term.children))]

    return zlib.compress(json.dumps(to_list(wrapper)).encode())


def loads(data: bytes) -> Term:
    def from_list(fields: list) -> Term:
        return Term(*fields[:-1], list(map(from_list, fields[-1])))

    return from_list(json.loads(zlib.decompress(data)))


def _make_element_term(token: StartTag) -> Term:
    tag, attributes = token
    if not attributes:
        return Term(tag, furniture=tag in _BOILERPLATE_TAGS)
    names, role = token.names, attributes.get("role")
    # Strip digits: they are usually page or post ids and do not distinguish elements.
    name = re.sub(r"\d+", "", names[0])[:40] if names else ""
    return Term(
        role if role in ("main", "article") else tag, name, _is_boilerplate(token)
    )


def _is_boilerplate(token: StartTag) -> bool:
    return (
        token.tag in _BOILERPLATE_TAGS
        or token.hidden
        or not _BOILERPLATE_WORDS.isdisjoint(token.words)
    )


def _is_anchor(token: StartTag, heading: str) -> bool:
    """Return whether a heading or section id, such as `side-effects`, is just the slug of a non-boilerplate title."""
    title_words, id_words = (
        re.findall(r"[^\W\d_]+", text.lower())
        for text in (heading, token.attributes.get("id", ""))
    )
    is_content = not _LAYOUT_WORDS.issuperset(title_words) and (
        ADVERT_WORDS | _COMMENT_WORDS
    ).isdisjoint(title_words)
    return (
        (token.tag == "section" or token.tag in HEADING_TAGS)
        and id_words == title_words
        and is_content
    )


def _align_by_keys(
    left: list[Term], right: list[Term], key_funcs: list
) -> Iterator[tuple[Term | None, Term | None]]:
    if not (left and right and key_funcs):
        yield from [*((term, None) for term in left), *((None, term) for term in right)]
        return
    matcher = SequenceMatcher(
        None, list(map(key_funcs[0], left)), list(map(key_funcs[0], right))
    )
    left_end = right_end = 0
    for left_start, right_start, length in matcher.get_matching_blocks():
        yield from _align_by_keys(
            left[left_end:left_start], right[right_end:right_start], key_funcs[1:]
        )
        left_end = left_start + length
        right_end = right_start + length
        yield from zip(left[left_start:left_end], right[right_start:right_end])


def _collapse_repeats(
    terms: list[Term], unmatched_sets: Sequence[set[Term]] = ()
) -> list[Term]:
    """Collapse consecutive repetitions of a sequence of terms into a single repeated group.

    Each set in `unmatched_sets` is optional only as a whole: a page has either all of its terms or none.
    """
    if len(terms) < 2:
        return terms
    groups = list(_iter_repeat_groups(terms))
    collapsed = []
    positions = {}
    spans = []
    index = 0
    while index < len(terms):
        start = _find_repeat_start(
            collapsed, terms[index], len(terms) > _LONG_LIST_THRESHOLD
        )
        if start is None:
            positions[terms[index]] = len(collapsed)
            collapsed.append(terms[index])
            index += 1
            continue
        spans.append((start, len(collapsed) - 1))
        members, matches = collapsed[start:], {}
        for position, member in enumerate(members, start):
            if index < len(terms) and _are_similar(member, terms[index]):
                matches[member], positions[terms[index]] = terms[index], position
                index += 1
        # A repetition that is entirely present or absent only changes the repeat count, so it makes no term optional.
        for repetition in (list(matches.values()), members):
            if repetition[0].optional and (
                len(members) == 1
                or any(unmatched.issuperset(repetition) for unmatched in unmatched_sets)
            ):
                for term in repetition:
                    term.optional = False
                break
        for member in members:
            member.optional = (
                generalize(member, matches[member]).optional
                if member in matches
                else True
            )
    _set_repeat_groups(
        collapsed,
        [
            *spans,
            *(sorted((positions[first], positions[last])) for first, last in groups),
        ],
    )
    return collapsed


def _find_repeat_start(
    preceding: list[Term], term: Term, is_long_list: bool
) -> int | None:
    """Return the index of the recent term that `term` repeats, or None. Fixed layout elements do not count as repeats."""
    for index in reversed(
        range(max(len(preceding) - _MAX_GROUP_LENGTH, 0), len(preceding))
    ):
        other = preceding[index]
        is_adjacent = index == len(preceding) - 1
        is_variable = term.optional or other.optional or term.repeats or other.repeats
        if (
            is_long_list
            or is_variable
            or term.tag in _FLOW_CONTENT_TAGS
            or (is_adjacent and term.name)
        ) and _are_similar(other, term):
            return index
    return None


def _are_similar(first: Term, second: Term) -> bool:
    """Return whether one term can be a repetition of the other. Unnamed containers must also have similar children."""
    if first.label != second.label:
        return False
    return (
        first.tag in _FLOW_CONTENT_TAGS
        or bool(first.name)
        or _structural_signature(first) == _structural_signature(second)
    )


def _structural_signature(term: Term) -> tuple:
    return term.label, frozenset(
        (child.label, 2 * child.link_chars > child.chars) for child in term.children
    )


def _iter_repeat_groups(terms: list[Term]) -> Iterator[tuple[Term, Term]]:
    return (
        (terms[end + 1 - length], term)
        for end, term in enumerate(terms)
        for length in term.repeats
    )


def _set_repeat_groups(terms: list[Term], spans: list) -> None:
    """Set the repeated groups from inclusive (start, end) spans. If two partly overlap, extend one to contain the other."""
    for term in terms:
        term.repeats = ()
    resolved_spans: list[tuple[int, int]] = []
    for start, end in sorted(
        {tuple(span) for span in spans}, key=lambda span: (span[1], -span[0])
    ):
        for prev_start, prev_end in reversed(resolved_spans):
            if prev_end < start:
                break
            if prev_end < end:
                start = min(start, prev_start)
        resolved_spans.append((start, end))
        terms[end].repeats = sorted({*terms[end].repeats, end + 1 - start})
