"""Test article extraction from HTML pages. All sites in these tests are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lotledger.llm import jobs
from lotledger.llm.page_outline import outline_page
from lotledger.llm.site_templates import extract_main_text
from tests.helpers import make_df
from tests.llm.corpus import read_table_rows, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
FIRST = "The first paragraph tells what happened, and at some length."
SECOND = "The second one says what came of it."
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p>"
MALFORMED_HTML = "<p> </p> <div> </div> <li> <td> <tr> </table> <nav> <h1> <article> <svg> <![ <!-- & &#0; < x"
COMMENT_HTML = (
    "<p>A reader has a great deal to say about this, more than the author had. " * 4
)


def get_article_blocks(page):
    outline = outline_page(page)
    return [
        block
        for block, in_article in zip(outline["blocks"], outline["in_article"])
        if in_article
    ]


def run_text_extraction(spark, pages, **options):
    pages_df = make_df(
        spark,
        [(page_id, url, page) for page_id, (url, page) in enumerate(pages)],
        PAGES_SCHEMA,
    )
    return [
        row.text
        for row in extract_main_text(pages_df, **options).orderBy("page_id").collect()
    ]


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><nav>Home</nav><main>{ARTICLE_HTML}<aside>More</aside></main><footer>Us</footer>",
        f"<div>Buy</div><article><header><h1>Title</h1></header><p>{FIRST}<p>{SECOND}<footer>Tags</footer></article>",
        f"<article>{ARTICLE_HTML}<section id='comments'><article>{COMMENT_HTML}</article></section></article>",
        f"<article>{ARTICLE_HTML}</article><section class='commentList'><article>{COMMENT_HTML}</article></section>",
        f"<div class='cookie-bar'>Agree</div><div class='page has-sidebar'><div class=post>{ARTICLE_HTML}</div><p>Tips</div>",
        f"<form id=all><div>{ARTICLE_HTML}</div><form><label>Mail</label><input><button>Go</button></form></form>",
        f"<div><a href=/a>Home</a> | <a href=/b>Contact us</a></div><div>{ARTICLE_HTML}</div><p hidden>Secret<div></div>",
        f"<ul><li><a href=/a>Home<li><a href=/b>{SECOND * 9}</ul>{ARTICLE_HTML}",
        f"<div class=x1><p>Buy now</div><div class=x2>{ARTICLE_HTML}</div><div class=x3><h3>Readers</h3><p>{FIRST}</div>",
        f"<table><tr><td><ul><li><a href=/a>One<li><a href=/b>Two</ul><td>{ARTICLE_HTML}</table>",
        f"<title>Tab</title><style>p{{}}</style><script>a='</p><p>x'</script><!-- <p>old --><![bad]>{ARTICLE_HTML}",
        f"<div role=navigation>Menu</div>{ARTICLE_HTML}<div style='display: none'>Secret</div><svg><text>Logo</text></svg>",
    ],
)
def test_separates_article_from_boilerplate_using_markup(page):
    assert get_article_blocks(page) == ["Title", FIRST, SECOND]


def test_preserves_block_text():
    page = "<article><p>a<b>b</b> \n c<br>d&nbsp;&amp;amp; &#x41;&eacute; &lt;p&gt;"
    page += "<ul><li><a href=x>link</a><li>2</ul>tail"
    assert get_article_blocks(page) == ["ab c d &amp; Aé <p>", "link", "2", "tail"]


@given(
    st.lists(st.sampled_from([*MALFORMED_HTML.split(), "<a href>", "&#" + "9" * 5000]))
)
def test_malformed_html_produces_valid_outline(fragments):
    outline = outline_page(" ".join(fragments))
    assert all(
        0 <= start < end <= len(outline["blocks"])
        for _, start, end, _ in outline["subtrees"]
    )


@pytest.mark.parametrize("trust_markup", [False, True])
def test_detects_unmarked_templates_per_host(spark, as_if_large, trust_markup):
    banner = "<div><p>Welcome to us</p></div>"
    share_prompt = "<p>Please tell your friends.</p>"
    articles = [
        [
            f"Story {n} begins here. {FIRST}",
            f"Story {n} ends.",
            *[SECOND] * (n % 3 == 0),
        ]
        for n in range(12)
    ]
    bodies = ["".join(f"<p>{block}</p>" for block in article) for article in articles]
    pages = [
        (
            f"https://user@NEWS.example:80/{n}",
            f"{banner}<div>{body}{share_prompt}</div><div>Offer {n % 4}</div>",
        )
        for n, body in enumerate(bodies)
    ]
    pages += [("http://news.example/copy", pages[0][1])] * 60 + [
        ("http://other.example/", f"{banner}{share_prompt}")
    ]
    texts = ["\n\n".join(article) for article in articles]
    expected = [*texts, *[texts[0]] * 60, "Welcome to us\n\nPlease tell your friends."]
    assert run_text_extraction(spark, pages, trust_markup=trust_markup) == expected


def test_handles_edge_case_rows(spark):
    long_page = "".join(f"<div><p>Block {n}" for n in range(20_000))
    rows = [
        (1, "x", None),
        (2, "", ""),
        (None, None, "no \U0001f600 tags"),
        *[(3, "//a.example", ARTICLE_HTML)] * 9,
    ]
    result_df = extract_main_text(
        with_conflicting_columns(
            make_df(spark, [*rows, (4, None, long_page)], PAGES_SCHEMA)
        )
    )
    texts = ["no \U0001f600 tags", "", "", *[f"Title\n\n{FIRST}\n\n{SECOND}"] * 9]
    texts.append("\n\n".join(f"Block {n}" for n in range(20_000)))
    assert result_df.orderBy("page_id").select("text", "n_chars").collect() == [
        (text, len(text)) for text in texts
    ]
    assert run_text_extraction(spark, []) == []


def test_job_extracts_article_from_each_page(spark, data_dir):
    expected = {}
    for page in read_table_rows(data_dir, "pages"):
        blocks = re.split(
            "<p>|<h1>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        blocks = [
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        ]
        expected[page["page_id"]] = (page["url"], "\n\n".join(filter(None, blocks)))
    assert {
        row.page_id: (row.url, row.text)
        for row in jobs.page_texts(spark, data_dir).collect()
    } == expected
