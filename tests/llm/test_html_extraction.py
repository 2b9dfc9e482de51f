import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.samples import sort_rows, make_text, table, collect_sorted
from textmatrix.llm import queries
from textmatrix.llm.html_extraction import extract_main_text
from textmatrix.llm.suffix_array import ngram_page_counts, suffix_array

PAGES_SCHEMA = "page_id long, url string, html string"
MARKUP_CASES = {
    "<p>a &amp; b&#33; &eacute;&lt;p&gt;</p><P>c\n\t d<br>e</P>": "a & b! é<p>\n\nc d e",
    "<title>t</title><script>x='</p><p>y'</script><style>p{}</style><!-- <p>z -->a": "a",
    "<nav>n</nav><div class=ad>x</div><article><h1>T</h1><p><b>a<br><p>b</article>f": "T\n\na\n\nb",
    "<header>h</header><main><p>a<form>f</form><aside>s</aside><p>b</main><p>c": "a\n\nb",
    "<article><header><h1>T</h1></header>a<div id='user-comments'><article>c": "T\n\na",
    "<div class='has-sidebar'>a <span class=share>x</span>b<i>c</i><button>y</button>": "a bc",
    "<p class=cookie-notice>n<p>a<p hidden>h<ul><li><a href='/>'>menu</a><li>b</ul>": "a\n\nb",
    "<form><article>a</article></form>": "a",
    "<div class=content-sidebar-wrap><article>a</article><div class=sidebar>s t</div></div>": "a",
    "<div class=right-sidebar><h1>T</h1><p>a b<div class=widget-area>w x y</div></div>": "T\n\na b",
    "<article class='post comments-open'>a<ol class=comment-list><li>c d e</ol></article>f": "a",
    "<article>a<section id=related-work>b</section><h2 id=social-impact>c": "a\n\nb\n\nc",
    "<article>a<section id=market-share>b</section><section id=comments>c</section>": "a\n\nb",
    "<article>a<ul class=more-related-reading><li><a href=/>elsewhere</a></ul>": "a",
    "<form><nav>n</nav><div><p>a b<p>c</div></form>": "a b\n\nc",
    "<main><p>a b c</p><article>d e</article></main><article>f g</article>": "a b c",
    "<main><h1>T</h1><p>a b c</main><article>a longer reader's comment</article>": "T\n\na b c",
    "<main><header><h1>T</h1></header><p>a</main>": "T\n\na",
    "<header><h1>Site</h1></header><main><h1>T</h1><article>a</article></main>": "T\n\na",
    "<h1>T</h1><p>by me</p><article>a b c d e</article>": "T\n\nby me\n\na b c d e",
    "<article>a b</article><article>c</article>": "a b\n\nc",
    "<nav>n</nav><div class=ad>buy this</div><article></article><footer>f</footer>": "",
    "1 < 2 <svg/> ok <p title='unclosed": "1 < 2 ok",
    "<div>" * 20_000 + make_text(40_000, 0) + "</b>" * 20_000: make_text(40_000, 0),
    "<html><body></body></html>": "",
    "": "",
    None: "",
}


def extract_texts(spark, rows, **options):
    return collect_sorted(
        extract_main_text(table(spark, rows, PAGES_SCHEMA), **options).select(
            "page_id", "text"
        )
    )


def make_nonsemantic_page(k):
    """Build a page with no semantic markup to distinguish boilerplate from content."""
    return (
        f"<div>{make_text(12, -1)}</div><div>Home</div><div>{make_text(10, -2 - k % 3)}</div>"
        f"<div>The {make_text(30, 100 + k)}</div><div>{make_text(20, 300 + k)} {make_text(9, -7)}</div>"
        f"<div>{make_text(12, -8)} day {k}</div>"
    )


def test_extracts_text_from_markup_and_edge_case_rows(spark):
    rows = [
        (k, f"http://host{k}.example/", html) for k, html in enumerate(MARKUP_CASES)
    ]
    edge_case_rows = [(None, None, "<p>a"), (50, "", "<p>b"), (50, "", "<p>b")]
    expected = [*enumerate(MARKUP_CASES.values()), (None, "a"), (50, "b"), (50, "b")]
    assert extract_texts(spark, rows + edge_case_rows) == sort_rows(expected)
    assert extract_texts(spark, []) == []


@pytest.mark.parametrize("shard_bytes", [1 << 20, 20_000])
def test_detects_boilerplate_from_repetition_alone(spark, shard_bytes):
    hosts = ["News.example", "www.news.example"] * 60
    rows = [
        (k, f"https://{host}/{k}", make_nonsemantic_page(k))
        for k, host in enumerate(hosts)
    ]
    expected = [
        (k, f"The {make_text(30, 100 + k)}\n\n{make_text(20, 300 + k)}")
        for k in range(120)
    ]
    other_host_row = (999, "https://other.example/", f"<div>{make_text(12, -1)}</div>")
    actual = extract_texts(spark, [*rows, other_host_row], shard_bytes=shard_bytes)
    assert actual == sort_rows([*expected, (999, make_text(12, -1))])


@pytest.mark.parametrize("shard_bytes", [1 << 30, 20_000, 1])
def test_boilerplate_threshold_applies_across_all_shards_of_host(spark, shard_bytes):
    # Out of 300 distinct pages, text on 30 meets the threshold and text on 29 falls just below it.
    notice = make_text(12, -1)
    rare_text = make_text(12, -2)
    bodies = {k: make_text(40, 100 + k) for k in range(299)}
    suffixes = dict.fromkeys(range(30), notice) | dict.fromkeys(
        range(30, 59), rare_text
    )
    pages = {k: f"<p>{text}<p>{suffixes.get(k, '')}" for k, text in bodies.items()} | {
        299: ""
    }
    expected = (
        bodies | {k: f"{bodies[k]}\n\n{rare_text}" for k in range(30, 59)} | {299: ""}
    )
    for k in range(300, 360):
        pages[k], expected[k] = f"<!-- copy {k} -->{pages[30]}", expected[30]
    rows = [(k, f"http://a.example/{k}", html) for k, html in pages.items()]
    assert extract_texts(spark, rows, shard_bytes=shard_bytes) == sort_rows(
        expected.items()
    )


def test_handles_large_hosts_with_empty_or_duplicate_rows(spark):
    rows = [
        (1, "http://a.example/", None),
        (2, "http://b.example/", f"<p>{make_text(20, 1)}"),
    ] * 64
    assert extract_texts(spark, rows, shard_bytes=1) == sort_rows(
        [(1, ""), (2, make_text(20, 1))] * 64
    )


def test_drops_unmarked_comments_outside_main_container(spark):
    parts = [make_text(40, 1), make_text(40, 2), "an item"]
    html = (
        "<div class=a><p>We use cookies</div><div class=b><div><h1>Title</h1></div><div><p>Lead"
        "</div><div class=c><p>{}</div><div class=c><p>{}<ul><li>{}</ul></div></div>"
    ).format(*parts) + "".join(
        f"<div class=d><p>{make_text(15, k)}</div>" for k in (3, 4)
    )
    assert extract_texts(spark, [(1, "a.example", html)]) == [
        (1, "\n\n".join(["Title", "Lead", *parts]))
    ]


def test_duplicates_and_quotations_are_not_boilerplate(spark):
    story = make_text(200, 1)
    quotation = make_text(20, 2)
    notice = make_text(10, 3)
    duplicates = {k: f"{story} {k // 2}" for k in range(20)}
    articles = {
        k: make_text(50, k) + f"\n\n{quotation}" * (k % 2) for k in range(100, 120)
    }
    rows = [(k, "http://a.example/", f"<p>{text}") for k, text in duplicates.items()]
    for k, text in articles.items():
        body = text.replace("\n\n", "<p>")
        rows.append((k, "http://b.example/", f"<article>{body}<p>{notice}</article>"))
    assert extract_texts(spark, rows) == sort_rows((duplicates | articles).items())


@pytest.mark.parametrize("shard_bytes", [1 << 20, 1])
def test_drops_notices_inside_articles_but_keeps_near_duplicates(spark, shard_bytes):
    unique_texts = [make_text(30, 100 + k) for k in range(48)]
    story = make_text(200, 1)
    cases = {
        "half": [
            (text + f"<p>{make_text(15, 2)}" * (k % 2), text)
            for k, text in enumerate(unique_texts)
        ],
        "long": [(f"{text}<p>{make_text(120, 3)}", text) for text in unique_texts],
        "copies": [(f"{story} {k}",) * 2 for k in range(48)],
        "mixed": [
            (f"{story} {k}" if k % 2 else text,) * 2
            for k, text in enumerate(unique_texts)
        ],
    }
    rows, expected = [], []
    for host, articles in cases.items():
        for body, text in articles:
            expected.append((len(rows), text))
            rows.append(
                (len(rows), f"http://{host}.example/", f"<article>{body}</article>")
            )
    assert extract_texts(spark, rows, shard_bytes=shard_bytes) == sort_rows(expected)


def test_keeps_line_repeated_at_different_positions_across_articles(spark):
    line = make_text(12, 1)
    headline = make_text(10, 2)
    expected = []
    for k in range(48):
        paragraphs = [make_text(30, 100 + k), make_text(30, 200 + k)]
        paragraphs[k % 4 : k % 4] = [line] * (k % 4 < 3)
        expected.append((k, "\n\n".join([headline, *paragraphs])))
    pages = {
        k: "<article><h1>" + text.replace("\n\n", "</h1><p>") for k, text in expected
    }
    rows = [(k, "http://a.example/", html) for k, html in pages.items()]
    assert extract_texts(spark, rows) == sort_rows(expected)


def test_large_host_is_parsed_and_shuffled_once(spark):
    rows = [(k, f"http://a.example/{k}", make_nonsemantic_page(k)) for k in range(64)]
    result_df = extract_main_text(table(spark, rows, PAGES_SCHEMA), shard_bytes=1)
    result_df.collect()
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert plan.count("MapInArrow") == 1 and plan.count("GroupsInArrow") >= 4


class ArticleTextParser(HTMLParser):
    """Extract the headline and paragraphs inside ``article`` using the standard library parser."""

    def __init__(self, html):
        super().__init__()
        self.blocks = [""]
        self.feed(re.search("(?s)<article>.*</article>", html)[0])
        self.text = "\n\n".join(
            " ".join(block.split()) for block in self.blocks if block.strip()
        )

    def handle_starttag(self, tag, attributes):
        self.blocks[-1] += " " * (tag == "br")
        self.blocks += [""] * (tag in ("p", "h1"))

    def handle_data(self, data):
        self.blocks[-1] += data


def test_extracts_full_article_from_every_stored_page(spark, data_root):
    pages = queries.read(spark, f"{data_root}/sf0.1", "pages").collect()
    result_df = queries.page_texts(spark, f"{data_root}/sf0.1").select(
        "page_id", "text"
    )
    assert dict(result_df.collect()) == {
        page.page_id: ArticleTextParser(page.html).text for page in pages
    }


def test_removes_boilerplate_from_stored_pages_without_semantic_markup(
    spark, data_root
):
    def strip_semantic_tags(html):
        html = re.sub("</?(nav|ul|a|article)( [^>]*)?>", "", html)
        return re.sub("<(/?)(div|footer|h1|li)[^>]*>", r"<\1p>", html)

    pages = queries.read(spark, f"{data_root}/sf0.1", "pages").collect()
    layouts = [
        (page.url.split("/")[2], re.search("<nav>.*</nav>", page.html)[0])
        for page in pages
    ]
    layout_counts = Counter(layouts)
    actual = dict(
        extract_texts(
            spark,
            [(page_id, url, strip_semantic_tags(html)) for page_id, url, html in pages],
        )
    )
    templated_pages = [
        page for page, layout in zip(pages, layouts) if layout_counts[layout] >= 3
    ]
    is_clean = [
        actual[page.page_id] in ArticleTextParser(page.html).text
        for page in templated_pages
    ]
    is_exact = [
        actual[page.page_id] == ArticleTextParser(page.html).text
        for page in templated_pages
    ]
    assert (
        len(templated_pages) > 400
        and np.mean(is_clean) > 0.9
        and np.mean(is_exact) > 0.8
    )


@given(
    st.lists(st.lists(st.integers(0, 2), max_size=25), min_size=1, max_size=5),
    st.integers(1, 4),
)
def test_suffix_array_and_ngram_page_counts_match_brute_force(pages, length):
    pages = [[*page, -1 - k] for k, page in enumerate(pages)]
    tokens = sum(pages, [])
    page_ids = [k for k, page in enumerate(pages) for _ in page]
    positions = range(len(tokens))
    assert suffix_array(np.array(tokens)).tolist() == sorted(
        positions, key=lambda k: tokens[k:]
    )
    expected = [
        len(
            {
                page_ids[j]
                for j in positions
                if tokens[j : j + length] == tokens[k : k + length]
            }
        )
        for k in positions
    ]
    assert (
        ngram_page_counts(np.array(tokens), np.array(page_ids), length).tolist()
        == expected
    )
