"""Tests for wrapper induction and article extraction on synthetic sites."""

import html
import re
from functools import reduce
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import jobs, wrappers
from holdfast.llm.html_extraction import (
    extract_main_text,
    learn_wrappers,
    extract_page_text,
)
from holdfast.llm.html_tokens import StartTag, tokenize
from holdfast.sources.tables import create_local_df
from tests.helpers import collect_sorted
from tests.llm.corpora import collect_by_id, random_text

PAGES_SCHEMA = "page_id bigint, url string, html string"
LINKS = "".join(
    f"<li><a href='/{name}'>{name}</a>" for name in ("home", "news", "about")
)
LAYOUTS = {
    "semantic": """<header><h1>Site</h1></header><nav><ul>{links}</ul></nav><div class="cookie-notice">{other}</div>
        <main><article><header><h1>{title}</h1><p>By someone</header>{body}<div class=ad>{other}</div>
        <section id=comments>{comments}</section></article></main><aside>{other}</aside><footer>{other}</footer>""",
    "classes": """<div class="wrap has-sidebar"><div id="topMenu">{links}</div><div class="post"><h1>{title}</h1>
        <div class="entry">{body}</div></div><div class="comment-list">{comments}</div>
        <div class="sidebar"><p>{other}</div></div><form><label>Mail</label><button>Send</button></form>""",
    "nameless": """<div><ul>{links}</ul></div><div><p>{legal}</p></div><div><h1>{title}</h1>{body}
        <div>Print this page</div></div><div>{comments}</div><div>{other}</div>""",
    "table": """<form><table><tr><td><ul>{links}</ul><td><h1>{title}</h1>{body}<td>{other}</table></form>""",
}


def induce_wrapper(*pages: str) -> wrappers.Term:
    return reduce(
        wrappers.generalize,
        (wrappers.build_page_wrapper(tokenize(page)) for page in pages),
    )


def make_site(layout: str, n_pages: int) -> list[tuple[str, str]]:
    """Generate (page HTML, expected article text) pairs for the given layout."""
    rng, pages = Random(1), []
    legal_text = random_text(rng, 400)
    for _ in range(n_pages):
        blocks = [
            random_text(rng, 4),
            *(random_text(rng, rng.randint(1, 80)) for _ in range(rng.randint(1, 6))),
        ]
        body = "".join(f"<p>{block}" for block in blocks[1:])
        comments = "".join(
            f"<div><h4>x</h4><p>{random_text(rng, 25)}</div>"
            for _ in range(rng.randint(0, 9))
        )
        boilerplate = {
            "links": LINKS,
            "other": random_text(rng, 9),
            "legal": legal_text,
            "comments": comments,
        }
        pages.append(
            (
                LAYOUTS[layout].format(title=blocks[0], body=body, **boilerplate),
                " ".join(blocks),
            )
        )
    return pages


@pytest.mark.parametrize(
    ("pages", "expression"),
    [
        (
            ["<div>Price</div><div>3</div>", "<div>Price</div><div>4</div>"],
            "<div>#fixed</div><div>#slot</div>",
        ),
        (
            ["<h1>a</h1>", "<nav>x</nav><h1>b</h1>"],
            "(<nav>#fixed</nav>)?<h1>#slot</h1>",
        ),
        (
            ["<div>a</div>", "<div>b</div><div>c</div><div>d</div>"],
            "(<div>#slot</div>)+",
        ),
        (["<th>a<td>b", "<th>c<td>d<th>e<td>f"], "(<th>#slot</th><td>#slot</td>)+"),
        (["<h2>a</h2><p>b<p>c<h2>d</h2><p>e"], "(<h2>#slot</h2>(<p>#slot</p>)+)+"),
    ],
)
def test_mismatches_generalize_to_slots_optionals_and_repeats(pages, expression):
    assert (
        str(wrappers.loads(wrappers.dumps(induce_wrapper(*pages))))
        == f"<body>{expression}</body>"
    )


TAG_SOUP = st.lists(
    st.sampled_from("<p> </p> <div> </div> <h2> <ul> <li> </ul> <td> <b> x y".split()),
    max_size=14,
)


@settings(deadline=None, derandomize=True, max_examples=500)
@given(st.lists(TAG_SOUP.map("".join), min_size=1, max_size=4))
def test_wrapper_matches_all_training_pages(pages):
    expression = re.sub("#slot|#fixed", "#", str(induce_wrapper(*pages)))
    for page in pages:
        tokens = (
            (
                "</>"
                if not token
                else f"<{token.tag}>" if isinstance(token, StartTag) else "#"
            )
            for token in tokenize(page)
        )
        assert re.fullmatch(
            re.sub(r"</\w+>", "</>", expression), f"<body>{''.join(tokens)}</>"
        )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    pages, articles = zip(*make_site(layout, 30))
    wrapper = induce_wrapper(*pages)
    assert [extract_page_text(page, wrapper) for page in pages] == list(articles)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        ("just  text\n", "just text"),
        ("<nav>menu</nav><article></article><footer>end</footer>", ""),
        (
            "<p>a &amp;lt; b&#233;&#x20; &bogus; 1 < 2<br>c</p>",
            "a &lt; bé &bogus; 1 < 2 c",
        ),
        (
            "<P title='>'>un<b>bro</b>ken <a href=x>link</a><script>a='</p>'</script><!-- <p>no -->",
            "unbroken link",
        ),
        (
            "<article><p>a<ul><li>b<li>c</ul><table><tr><td>d<td>e</table><article>reply</article>f",
            "a b c d e f",
        ),
        ("<p>cut off <a href='", "cut off"),
        (f"<p>&#{'9' * 5000};", "�"),
        ("<div>" * 5000 + "deep", "deep"),
    ],
    ids=lambda value: value[:12],
)
def test_handles_markup_edge_cases(page, text):
    assert extract_page_text(page) == text


@pytest.mark.parametrize(
    ("inside", "text"),
    [
        ("<h2 id='related-work'>2. Related work</h2><p>b", "a 2. Related work b"),
        (
            "<section id='side_effects'><h2>Side effects</h2><p>b</section>",
            "a Side effects b",
        ),
        (
            "<section id='side-effects' class=ad><h2>Side effects</h2><p>x</section>",
            "a",
        ),
        ("<section id='reader-comments'><h2>Reader comments</h2><p>x</section>", "a"),
        ("<section id='cookie-notice'><h2>Cookie notice</h2><p>x</section>", "a"),
        ("<section id='related-posts'><h2>See also</h2><p>x</section>", "a"),
    ],
)
def test_heading_anchor_id_does_not_mark_section_as_boilerplate(inside, text):
    assert extract_page_text(f"<article><p>a</p>{inside}</article>") == text


@pytest.mark.parametrize(
    ("inside", "text"),
    [
        ("a <span class=ad>Buy <span>it</span> now</span> b", "a b"),
        (
            "a <a class='sponsored' href=x>Buy</a> <b hidden>x</b>b<i style='DISPLAY: None'>x</i>c",
            "a bc",
        ),
        ("a <span class=comment># code</span> b", "a # code b"),
        (
            "a <img class=ad src=x> b <span hidden>never closed<p>c</span> d",
            "a b never closed c d",
        ),
    ],
)
def test_removes_inline_ads_and_hidden_text(inside, text):
    assert extract_page_text(f"<article><p>{inside}</article>") == text


def test_keeps_article_with_comments_open_class():
    assert (
        extract_page_text(
            "<article class='post comments-open'><h2>a</h2><p>b</article><div class=comments>x</div>"
        )
        == "a b"
    )


def test_duplicate_pages_are_not_treated_as_template_text():
    for layout in ("semantic", "classes"):
        ((page, article),) = make_site(layout, 1)
        assert extract_page_text(page, induce_wrapper(*[page] * 5)) == article


def test_pruned_wrapper_preserves_article_text():
    pages, articles = zip(*make_site("semantic", 5))
    wrapper = induce_wrapper(*pages)
    assert wrappers.prune(wrapper, 4) == 4 >= len(list(wrapper.walk()))
    assert [extract_page_text(page, wrapper) for page in pages] == list(articles)


def test_learns_host_wrappers_across_partitions_and_preserves_edge_case_rows(spark):
    cases = [
        (f"https://{layout}.example/{n}", *page)
        for layout in LAYOUTS
        for n, page in enumerate(make_site(layout, 20))
    ]
    long_text = random_text(Random(2), 200_000)
    cases += [
        (None, "<p>a", "a"),
        ("::", None, ""),
        ("http://long.example", "<p>".join(long_text.split()), long_text),
    ]
    rows = [
        *((n, *page) for n, page in enumerate(cases)),
        (None, *cases[0]),
        (0, *cases[0]),
    ]
    conflicting_columns = "1 AS host", "2 AS wrapper"
    pages_df = (
        create_local_df(spark, rows, f"{PAGES_SCHEMA}, text string")
        .selectExpr("*", *conflicting_columns)
        .repartition(7)
    )
    expected_df = create_local_df(
        spark,
        [(n, url, text, len(text)) for n, url, _, text in rows],
        f"{PAGES_SCHEMA}, n bigint",
    )
    assert collect_sorted(extract_main_text(pages_df)) == collect_sorted(expected_df)
    assert (
        wrappers.loads(
            collect_by_id(learn_wrappers(pages_df.filter("page_id < 80")), "wrapper")[
                "table.example"
            ]
        ).n
        == 20
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(create_local_df(spark, [], PAGES_SCHEMA)).collect() == []


def test_job_returns_text_of_each_article_element(spark, sample):
    pages = collect_by_id(spark.read.parquet(f"{sample}/pages.parquet"), "html")
    articles = {
        page_id: re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        for page_id, page in pages.items()
    }
    expected = {
        page_id: " ".join(html.unescape(re.sub("<.*?>", " ", text)).split())
        for page_id, text in articles.items()
    }
    assert collect_by_id(jobs.page_texts(spark, sample), "text") == expected
