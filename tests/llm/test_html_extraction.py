"""Test main text extraction on hand-written synthetic HTML and on the sample pages."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.comparing import assert_same_rows
from tests.llm.corpora import CONFLICTING_COLUMNS, read_parquet_rows
from tillsight.llm import queries
from tillsight.llm.html_extraction import extract_main_text, select_content_paths
from tillsight.llm.page_outline import parse_outline

PAGE_SCHEMA = "page_id long, url string, html string"


@pytest.mark.parametrize(
    "markup, text",
    [
        ("", ""),
        ("just  text", "just text"),
        (
            "<nav><a>Home</a></nav><div class=ad><div>Buy this thing now</div></div><footer>Ours</footer>",
            "",
        ),
        ("<p>a &amp; b&#33; &lt;p&gt; &amp;amp; 1 < 2</p>", "a & b! <p> &amp; 1 < 2"),
        (
            "<P> one\n\t<B>t</B>wo<br>three <p>four</p> five",
            "one two three\n\nfour\n\nfive",
        ),
        (
            "<title>T</title><style>p{}</style><script>s='<p>x</p>'</script><!-- <p>y --><p title='a>b'>z",
            "z",
        ),
        (
            "<article><h1>Title</h1><div><p>The whole long story.</p></div></article>",
            "Title\n\nThe whole long story.",
        ),
        (
            "<article><header><h1>Title</h1><p>By us</header><p>Story<footer>Tags</footer></article>",
            "Title\n\nStory",
        ),
        (
            "<main><p>Story <span class=share-button>Share</span>ends<form><p>Sign up</form><p hidden>No</main>",
            "Story ends",
        ),
        (
            "<article>Short</article><section id=userComments><article>A much longer comment</article></section>",
            "Short",
        ),
        (
            "<div><ul><li class=ad>x<li>one<li>two</ul><table><tr class=ad><td>y<tr><td>a<td>b</table></div>",
            "one\n\ntwo\n\na\n\nb",
        ),
        (
            "<div><a>First link</a> <a>Second link</a></div><div>Prose, <a>linked</a> once.</div>",
            "Prose, linked once.",
        ),
        (
            "<form><div class='has-sidebar'><main>Story</main><aside>Other</aside></div></form>",
            "Story",
        ),
        ("<b><div class=story><p>one</b> two<p>three</div>", "one two\n\nthree"),
        ("<article><p>cut off <a href='x", "cut off"),
        pytest.param(
            "<div>" * 30_000 + "deep" + "</span>" * 30_000, "deep", id="deeply nested"
        ),
        pytest.param(
            "<b><p>" + "<i>x" * 30_000 + "</b>" * 30_000,
            "x" * 30_000,
            id="stray end tags",
        ),
        pytest.param(
            "<article>" + "<p>again" * 50_000,
            "\n\n".join(["again"] * 50_000),
            id="very long",
        ),
    ],
)
def test_extracts_text_without_host_content_paths(markup, text):
    assert parse_outline(markup).text([]) == text


TAGS = "p div article main li td tr a b nav form script header h1 br".split()
HTML_FRAGMENTS = [
    *(f"<{tag}>" for tag in TAGS),
    *(f"</{tag}>" for tag in TAGS),
    "<div class=ad>",
    "<",
    "<!--",
    "-->",
    '"',
    "&#",
    "word ",
]


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40).map("".join))
def test_normalizes_block_whitespace_for_arbitrary_markup(markup):
    text = parse_outline(markup).text(["body>div"])
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n\n")
    )


def render_page(post_id, article, comments):
    return f"<div class='post-{post_id} story'><p>{article}</div><div class='talk'><p>{comments}</div><ul>{'<li><a>A link to elsewhere</a>' * 20}</ul>"


def test_host_content_paths_override_page_heuristics(spark, without_broadcasts):
    article = "A story of some length, told in full."
    comments = "Readers go on and on about it. " * 9 + "Really."
    cases = [
        (
            n,
            f"https://News.example.com:8080/{n}",
            render_page(n, article, "Nice."),
            article,
        )
        for n in range(8)
    ]
    cases += [
        (n, "http://news.example.com?gallery", "<main>Pictures</main>", "Pictures")
        for n in (10, 11, 12, 12)
    ]
    cases += [
        (20, "//user@news.example.com/", render_page(20, "Brief.", comments), "Brief."),
        (21, "http://news.example.com", render_page(21, "", comments), ""),
        (
            22,
            "http://news.example.com",
            "<div class=story>One</div><div class=story>and two</div>",
            "One\n\nand two",
        ),
        (
            23,
            "http://news.example.com",
            "<section>Another layout</section>",
            "Another layout",
        ),
        (24, "http://other.example.com", render_page(24, "Brief.", comments), comments),
        (25, None, "<p>No address", "No address"),
        (None, "not an address", None, ""),
    ]
    pages = spark.createDataFrame([case[:3] for case in cases], PAGE_SCHEMA)
    pages = pages.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, "paths", "text"], lit("extra"))
    )
    paths = select_content_paths(pages.coalesce(2))
    assert_same_rows(paths, [("news.example.com", ["body>div.story", "body>main"])])
    assert_same_rows(
        extract_main_text(pages, paths),
        [(page_id, url, text, len(text)) for page_id, url, _, text in cases],
    )


def test_empty_table(spark):
    assert extract_main_text(spark.createDataFrame([], PAGE_SCHEMA)).collect() == []


def test_extracts_articles_from_sample_pages(spark, medium_data):
    def extract_article(markup):
        blocks = re.split(
            r"</?(?:p|h1)>",
            markup[markup.index("<article>") : markup.index("</article>")],
        )
        texts = (
            " ".join(html.unescape(re.sub(r"<[^>]*>", " ", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = read_parquet_rows(medium_data, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article(markup), len(extract_article(markup)))
        for page_id, url, markup in pages
    ]
    assert_same_rows(queries.page_texts(spark, medium_data), expected)
