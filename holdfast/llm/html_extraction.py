"""Main text extraction from web pages, using a wrapper (site template) learned from all pages of each host.

The wrapper captures what a single page cannot show: which text is site boilerplate, which slots hold links, and which
part of the layout usually holds the most prose. Markup that identifies an element as an article, menu, ad or comment
is trusted. Text blocks are decoded, whitespace-normalized and joined with single spaces in document order.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import arrow_schema, rows_to_batches, batches_to_rows
from holdfast.llm.html_tokens import HEADING_TAGS, tokenize
from holdfast.llm.wrappers import (
    TEXT,
    Term,
    match_terms,
    dumps,
    generalize,
    loads,
    build_page_wrapper,
    prune,
)
from holdfast.operators.joins import lookup_join
from holdfast.sources.storage import checkpoint

# Maximum wrapper size. Page elements that were pruned from the wrapper fall back to the page's own statistics.
MAX_TERMS = 2000

_TERMS_PER_TASK = 200_000
_PRUNE_EVERY = 64
_N_SALTS = 64
_CACHED_WRAPPERS = 128
# Text is boilerplate if it never varies and appears on at least this many pages and at least half of the host's pages.
_MIN_PAGES_FOR_FIXED = 3
_PROSE_TAGS = HEADING_TAGS | frozenset([TEXT, "p", "pre", "blockquote"])
_HOST_EXPR = r"lower(regexp_extract(nvl(url, ''), '^(?:[^:/?#]+://)?(?:[^/?#@]*@)?([^/?#:]*)', 1))"
_WRAPPER_SCHEMA = "host string, wrapper binary"
_TEXT_SCHEMA = "page_id bigint, url string, text string, n_chars bigint"


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return `page_id`, `url`, `text` and `n_chars` for each (`page_id`, `url`, `html`) row, including duplicates.

    The text is empty if the page is null, empty or has no article. Pages without a URL are grouped under an empty host.
    If `wrappers` is not provided, it is learned from `pages`. A page whose host has no wrapper uses its own statistics.
    """
    schema = arrow_schema(_TEXT_SCHEMA)

    def extract_texts(rows: Iterable[tuple]) -> Iterator[tuple]:
        cache: dict[bytes, Term] = {}
        for page_id, url, html, serialized in rows:
            if serialized and serialized not in cache:
                cache = (cache if len(cache) < _CACHED_WRAPPERS else {}) | {
                    serialized: loads(serialized)
                }
            text = extract_page_text(
                html.decode(errors="replace"), cache.get(serialized)
            )
            yield page_id, url, text, len(text)

    wrappers = checkpoint(learn_wrappers(pages)) if wrappers is None else wrappers
    joined = lookup_join(_with_hosts(pages), wrappers, ["host"], "left").select(
        "page_id", "url", "html", "wrapper"
    )
    return joined.mapInArrow(
        lambda batches: rows_to_batches(
            extract_texts(batches_to_rows(batches)), schema
        ),
        _TEXT_SCHEMA,
    )


def learn_wrappers(pages: DataFrame, max_terms: int = MAX_TERMS) -> DataFrame:
    """Learn one `wrapper` per `host` from all of its pages, serialized in the format read by `wrappers.loads`.

    Pages are never shuffled. Each task aligns its own pages into partial wrappers, which are merged in two stages,
    the first one salted. The final task thus merges only a few wrappers, even for a host present in every partition.
    """
    schema = arrow_schema(_WRAPPER_SCHEMA)

    def learn_partial_wrappers(rows: Iterable[tuple]) -> Iterator[tuple]:
        by_host: dict[str, Term] = {}
        sizes, total_terms = {}, 0
        for host, html in rows:
            page = build_page_wrapper(tokenize(html.decode(errors="replace")))
            wrapper = by_host[host] = (
                generalize(by_host[host], page) if host in by_host else page
            )
            if wrapper.n.bit_count() == 1 or wrapper.n % _PRUNE_EVERY == 0:
                size = prune(wrapper, max_terms)
                total_terms, sizes[host] = total_terms + size - sizes.get(host, 0), size
            if total_terms > _TERMS_PER_TASK:
                yield from ((host, dumps(wrapper)) for host, wrapper in by_host.items())
                by_host, sizes, total_terms = {}, {}, 0
        yield from ((host, dumps(wrapper)) for host, wrapper in by_host.items())

    def merge_wrappers(rows: Iterable[tuple]) -> Iterator[tuple]:
        for host, group in groupby(rows, itemgetter(0)):
            wrapper = None
            for _, serialized in group:
                wrapper = (
                    generalize(wrapper, loads(serialized))
                    if wrapper
                    else loads(serialized)
                )
                prune(wrapper, max_terms)
            yield host, dumps(wrapper)

    def map_partitions(df: DataFrame, func) -> DataFrame:
        return df.mapInArrow(
            lambda batches: rows_to_batches(func(batches_to_rows(batches)), schema),
            _WRAPPER_SCHEMA,
        )

    wrappers = map_partitions(
        _with_hosts(pages).select("host", "html"), learn_partial_wrappers
    )
    for n_salts in (_N_SALTS, 1):
        salted = wrappers.withColumn(
            "lane", F.spark_partition_id() % n_salts
        ).repartition("host", "lane")
        wrappers = map_partitions(
            salted.drop("lane").sortWithinPartitions("host", "wrapper"), merge_wrappers
        )
    return wrappers


def extract_page_text(html: str, wrapper: Term | None = None) -> str:
    """Extract the main text of a single page, using its host's wrapper if provided."""
    texts: list[str] = []
    page = build_page_wrapper(tokenize(html), texts)
    slots = _PageLayout(page, wrapper or page).article_slots()
    return " ".join(
        texts[block]
        for block in sorted({block for slot in slots for block in slot.blocks})
    )


def _with_hosts(pages: DataFrame) -> DataFrame:
    typed = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "nvl(string(html), '') AS html",
    )
    return typed.withColumns(
        {"host": F.expr(_HOST_EXPR), "html": F.col("html").cast("binary")}
    )


class _PageLayout:
    """A page's term tree, paired with the matching statistics from its host's wrapper."""

    def __init__(self, page: Term, wrapper: Term):
        self._page, self._n_pages = page, wrapper.n
        self._known = dict(match_terms(page, wrapper))
        self._parents: dict[Term, Term] = {}
        self._strip(page, _count_prose_chars(page), in_article=False)
        # If nothing varies, the pages are duplicates of one article rather than a shared template. Ignore the wrapper.
        if wrapper.constant is not None or not self._weight(page):
            self._known, self._n_pages = {}, 1

    def article_slots(self) -> list[Term]:
        regions = self._regions()
        slots = [
            term for region in regions for term in region.walk() if term.tag == TEXT
        ]
        slots = [
            slot
            for slot in slots
            if not self._is_link(slot) or self._parents[slot].tag in _PROSE_TAGS
        ]
        if regions[0].tag in ("article", "main") and all(map(self._is_fixed, slots)):
            return slots
        return [
            slot
            for slot in slots
            if not self._is_fixed(slot) or self._parents[slot].tag == "h1"
        ]

    def _strip(self, term: Term, page_chars: int, in_article: bool) -> None:
        """Remove elements that the markup identifies as boilerplate. Nested articles are treated as comments."""
        retained = []
        for child in term.children:
            if in_article and child.tag == "article":
                continue
            if not child.furniture or (
                not in_article and _wraps_article(child, page_chars)
            ):
                retained.append(child)
            elif child.tag == "header" and (in_article or term.tag == "main"):
                retained += [node for node in child.walk() if node.tag in HEADING_TAGS]
        term.children = retained
        for child in retained:
            self._parents[child] = term
            self._strip(child, page_chars, in_article or child.tag == "article")

    def _regions(self) -> list[Term]:
        """Return the main content regions, including the headline.

        Prefer an `article` or `main` element. Otherwise use the container with the most prose, plus its sibling
        paragraphs if a headline is also a sibling.
        """
        terms = list(self._page.walk())
        headlines = [term for term in terms if term.tag == "h1" and self._weight(term)]
        for tag in ("article", "main"):
            matches = [term for term in terms if term.tag == tag]
            with_headline = [
                term
                for term in matches
                if any(node.tag == "h1" for node in term.walk())
            ]
            # Small articles alongside the page's headline are teasers for other pages.
            large = [
                term
                for term in matches
                if not headlines or 2 * self._weight(term) >= self._weight(self._page)
            ]
            if with_headline:
                return [max(with_headline, key=self._weight)]
            if large:
                return [max(large, key=self._weight), *headlines[:1]]

        best = max(
            (term for term in terms if term.tag not in _PROSE_TAGS),
            key=self._direct_weight,
        )
        while best.tag in ("li", "ul", "ol", "dd", "dl"):
            best = self._parents[best]
        parent = self._parents.get(best)
        siblings = (
            parent.children
            if parent and any(child in headlines for child in parent.children)
            else []
        )
        return [
            best,
            *headlines[:1],
            *(term for term in siblings if term.tag in _PROSE_TAGS),
        ]

    def _direct_weight(self, container: Term) -> float:
        """Return the length of the prose directly in the container, averaged over its occurrences on the host."""
        stats = self._known.get(container, container)
        prose = [
            child
            for child in stats.children
            if child.tag in _PROSE_TAGS and not child.furniture
        ]
        return (
            sum(self._varying_chars(term) for child in prose for term in child.walk())
            / stats.n
        )

    def _weight(self, container: Term) -> float:
        """Return the length of all non-boilerplate, non-link text in the container, averaged over its occurrences."""
        return (
            sum(map(self._varying_chars, container.walk()))
            / self._known.get(container, container).n
        )

    def _varying_chars(self, term: Term) -> int:
        stats = self._known.get(term, term)
        return 0 if self._is_fixed(term) else stats.chars - stats.link_chars

    def _is_fixed(self, slot: Term) -> bool:
        stats = self._known.get(slot, slot)
        is_frequent = min(stats.n, self._n_pages) >= max(
            _MIN_PAGES_FOR_FIXED, self._n_pages / 2
        )
        return stats.constant is not None and is_frequent

    def _is_link(self, slot: Term) -> bool:
        stats = self._known.get(slot, slot)
        return 2 * stats.link_chars > stats.chars


def _count_prose_chars(term: Term) -> int:
    return sum(node.chars - node.link_chars for node in term.walk())


def _wraps_article(term: Term, page_chars: int) -> bool:
    """Return whether an element flagged as boilerplate, such as a form around the whole page, contains the article."""
    tags = {node.tag for node in term.walk()}
    if term.tag in ("header", "footer", "nav", "aside"):
        return "main" in tags
    return "main" in tags or (
        {"h1", "p"} <= tags and 2 * _count_prose_chars(term) > page_chars
    )
